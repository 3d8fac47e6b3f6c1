SELECT nullif(COLUMNS(*), '') FROM raw_songs
