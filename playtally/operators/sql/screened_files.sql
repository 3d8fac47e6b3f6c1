SELECT object_key, file_name, modified_at, ok, ends_with(object_key, '.csv') AS is_csv,
       file_name IN (SELECT file_name FROM ${archive_objects}
                     WHERE starts_with(object_key, 'archive/streams/')) AS known
FROM ${inbox_objects} JOIN ${check_stream_headers} USING (object_key)
