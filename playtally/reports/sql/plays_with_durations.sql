SELECT user_id, day, coalesce(track_genre, 'unknown') AS track_genre, coalesce(duration_ms, 0) <= 0 AS is_fallback,
       CASE WHEN duration_ms > 0 THEN duration_ms ELSE 180000 END AS time_ms
FROM ${plays_by_day} LEFT JOIN ${clean_songs} USING (track_id)
