SELECT object_key, 'archive/streams/2024-07-15/' || file_name AS target_key
FROM ${inbox_objects}
WHERE starts_with(object_key, 'raw/streams/')
