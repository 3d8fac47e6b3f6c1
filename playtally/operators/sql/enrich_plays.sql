SELECT user_id, track_id, listen_time, day, coalesce(track_genre, 'unknown') AS track_genre,
       coalesce(track_name, 'unknown_song') AS track_name, 180000::BIGINT AS duration_ms
FROM ${plays_by_day} LEFT JOIN ${clean_songs} USING (track_id)
