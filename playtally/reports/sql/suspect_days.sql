WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, day, track_id) AS track_plays
    FROM (SELECT DISTINCT user_id, day, track_id, listen_time FROM ${plays_by_day})
    LEFT JOIN ${clean_songs} USING (track_id)
)
SELECT user_id, day
FROM heard
GROUP BY user_id, day
HAVING max(track_plays) >= greatest(30, count(*) / 2)
    OR count(DISTINCT hour(listen_time)) >= 18
    OR sum(CASE WHEN duration_ms > 0 THEN duration_ms ELSE 180000 END) > 24 * 3600000
