SELECT 'streams' AS dataset, concat_ws('|', user_id, track_id, listen_time) AS row_text
FROM raw_streams WHERE COLUMNS(* EXCLUDE (source_file)) NOT IN ${na_tokens}
UNION ALL SELECT 'songs', concat_ws('|', *COLUMNS(*)) FROM ${complete_songs}
UNION ALL SELECT 'users', concat_ws('|', *COLUMNS(*)) FROM ${complete_users}
