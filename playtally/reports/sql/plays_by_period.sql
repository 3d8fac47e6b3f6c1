SELECT period, date_trunc(period, day)::DATE AS period_start, unnest([track_genre, 'ALL']) AS track_genre, user_id, day
FROM (SELECT *, unnest(['week', 'month']) AS period FROM ${enrich_plays})
