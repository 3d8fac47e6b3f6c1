SELECT DISTINCT source_file, user_id, track_id, listen_time, 'stream' AS record_type,
       'stream_' || user_id || '_' || track_id AS uuid
FROM ${typed_play_rows}
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL
