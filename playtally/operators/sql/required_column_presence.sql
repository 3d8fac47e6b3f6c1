SELECT object_key, column_name, coalesce(list_contains(names, column_name), false) AS present
FROM (SELECT object_key, unnest(['user_id', 'track_id', 'listen_time']) AS column_name FROM inbox_files)
LEFT JOIN (SELECT object_key, names FROM ${csv_records} WHERE record_no = 1) USING (object_key)
WHERE starts_with(object_key, 'raw/streams/')
