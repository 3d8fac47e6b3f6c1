SELECT * FROM raw_users WHERE COLUMNS(*) NOT IN ${na_tokens}
