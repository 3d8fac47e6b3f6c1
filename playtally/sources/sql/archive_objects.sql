SELECT object_key, make_timestamp(epoch_us(modified_at)) AS modified_at,
       string_split(object_key, '/')[-1] AS file_name
FROM archive_files
