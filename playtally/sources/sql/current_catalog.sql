SELECT * FROM ${song_loads}
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY loaded_at DESC NULLS LAST) = 1
