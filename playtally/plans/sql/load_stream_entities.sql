SELECT 'stream_' || user_id || '_' || track_id AS uuid, user_id, track_id, max(listen_time) AS listen_time, record_type
FROM (SELECT * FROM ${stream_rows} UNION ALL BY NAME SELECT * EXCLUDE (uuid) FROM ${clean_streams})
GROUP BY ALL
