SELECT date_trunc('week', day)::DATE AS week_start, track_id, count(*) AS plays,
       (sum(count(*)) OVER (PARTITION BY week_start))::BIGINT AS week_plays
FROM ${plays_by_day}
GROUP BY week_start, track_id
