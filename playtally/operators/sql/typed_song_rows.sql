-- Reads the raw rows `song_rows`, with their `loaded_at`, which the enclosing statement defines.
SELECT loaded_at, nullif(id, '') AS id,
       lower(trim(nullif(COLUMNS(['track_id', 'artists', 'album_name', 'track_name', 'track_genre']), ''), ' ')),
       try_cast(regexp_extract(COLUMNS(['popularity', 'duration_ms', 'key', 'mode', 'time_signature']),
                               '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INT),
       CASE WHEN lower(trim(explicit, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(explicit, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS explicit,
       nullif(nullif(try_cast(regexp_extract(
           COLUMNS(['danceability', 'energy', 'loudness', 'speechiness', 'acousticness', 'instrumentalness',
                    'liveness', 'valence', 'tempo']),
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE), 'inf'), '-inf')
FROM song_rows
