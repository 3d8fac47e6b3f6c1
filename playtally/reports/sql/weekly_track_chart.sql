WITH chart AS (
    SELECT date_trunc('week', day)::DATE AS week_start, track_id, track_name, count(*) AS plays,
           count(DISTINCT user_id) AS listeners,
           (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, track_id))::INT AS chart_position
    FROM ${enrich_plays}
    GROUP BY week_start, track_id, track_name
    QUALIFY chart_position <= 100
)
SELECT *,
       (SELECT chart_position FROM chart
        WHERE track_id = c.track_id AND week_start = c.week_start - 7) AS previous_position,
       (SELECT count(*) FROM chart WHERE track_id = c.track_id AND week_start <= c.week_start) AS weeks_on_chart
FROM chart c
