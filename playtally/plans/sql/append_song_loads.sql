SELECT track_id, track_name, track_genre, duration_ms, loaded_at, count(*) OVER (PARTITION BY track_id) AS stored_copies
FROM ${song_loads}
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY loaded_at NULLS FIRST) = 1
