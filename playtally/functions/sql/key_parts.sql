SELECT 'example-bucket' AS bucket, object_key, left(object_key, length(object_key) - length(file_name)) AS folder,
       file_name, 's3://example-bucket/' || object_key AS uri
FROM ${archive_objects}
