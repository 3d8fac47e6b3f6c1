SELECT * FROM raw_songs WHERE COLUMNS(*) NOT IN ${na_tokens}
