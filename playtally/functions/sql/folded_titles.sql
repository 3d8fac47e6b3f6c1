SELECT track_name, lower(trim(nullif(track_name, ''), ' ')) AS folded FROM raw_songs
