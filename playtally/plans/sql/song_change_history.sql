WITH starts AS (
    SELECT * FROM ${song_loads}
    WINDOW loads AS (PARTITION BY track_id ORDER BY loaded_at NULLS FIRST)
    QUALIFY track_name IS DISTINCT FROM lag(track_name) OVER loads
         OR track_genre IS DISTINCT FROM lag(track_genre) OVER loads
)
SELECT track_id, (row_number() OVER versions)::INT AS version, track_name, track_genre,
       loaded_at AS valid_from, lead(loaded_at) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY track_id ORDER BY loaded_at NULLS FIRST)
