WITH items AS (
    SELECT 'song_' || track_id AS uuid, record_type, track_name, track_genre, popularity, loaded_at FROM ${song_loads}
    UNION ALL BY NAME
    SELECT 'user_' || user_id AS uuid, record_type, user_name, user_age, user_country, created_at, loaded_at
    FROM ${user_loads}
)
SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY loaded_at DESC NULLS LAST) = 1
