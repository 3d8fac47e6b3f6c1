WITH items AS (
    SELECT 'song_' || track_id AS uuid, record_type, track_id, track_name, loaded_at FROM ${song_loads}
    UNION ALL BY NAME
    SELECT 'user_' || user_id AS uuid, record_type, user_id::BIGINT AS user_id, user_name, loaded_at FROM ${user_loads}
)
SELECT * EXCLUDE (loaded_at) FROM items QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY loaded_at DESC NULLS LAST) = 1
UNION ALL BY NAME
SELECT * FROM ${load_stream_entities}
