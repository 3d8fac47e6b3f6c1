WITH marked AS (
    SELECT *, count(DISTINCT listen_time::DATE) OVER (PARTITION BY user_id, track_id) > 1 AS came_back
    FROM ${plays_with_next}
)
SELECT track_id, track_name, count(user_id) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT user_id) FILTER (came_back) AS returning_listeners,
       count(*) FILTER (gap_micros < 30000000) AS skips, skips / nullif(plays, 0) AS skip_rate,
       min(listen_time) AS first_listen, max(listen_time) AS last_listen
FROM ${clean_songs} LEFT JOIN marked USING (track_id)
GROUP BY track_id, track_name
