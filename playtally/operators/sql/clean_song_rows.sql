SELECT *, 'song' AS record_type
FROM ${typed_song_rows}
QUALIFY track_id IS NOT NULL AND track_name IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY loaded_at, track_id
    ORDER BY try_cast(regexp_extract(id, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT), id, artists, album_name,
             track_name, popularity, duration_ms, explicit, danceability, energy, key, loudness, mode, speechiness,
             acousticness, instrumentalness, liveness, valence, tempo, time_signature, track_genre)
