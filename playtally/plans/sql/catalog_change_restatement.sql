WITH restated AS (
    SELECT day, coalesce(track_genre, 'unknown') AS track_genre, count(*) AS plays, count(DISTINCT user_id) AS users
    FROM ${plays_by_day} LEFT JOIN ${current_catalog} USING (track_id)
    GROUP BY ALL
)
SELECT day, track_genre, coalesce(listen_count, 0) AS old_listen_count, coalesce(plays, 0) AS new_listen_count,
       coalesce(unique_listeners, 0) AS old_unique_listeners, coalesce(users, 0) AS new_unique_listeners
FROM ${daily_genre_metrics} FULL JOIN restated USING (day, track_genre)
WHERE old_listen_count != new_listen_count OR old_unique_listeners != new_unique_listeners
