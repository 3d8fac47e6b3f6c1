WITH song_rows AS (SELECT *, NULL AS loaded_at FROM raw_songs)
SELECT * EXCLUDE (loaded_at) FROM ${typed_song_rows}
