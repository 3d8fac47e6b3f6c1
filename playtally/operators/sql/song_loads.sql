WITH song_rows AS (
    SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at) FROM song_updates
    UNION ALL BY NAME
    SELECT * FROM raw_songs
)
SELECT * FROM ${clean_song_rows}
