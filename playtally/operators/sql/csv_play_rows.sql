SELECT object_key, string_split(object_key, '/')[-1] AS source_file,
       nullif(fields[list_position(folded, 'user_id')], '') AS user_id,
       nullif(fields[list_position(folded, 'track_id')], '') AS track_id,
       nullif(fields[list_position(folded, 'listen_time')], '') AS listen_time
FROM (SELECT *, [lower(trim(name)) FOR name IN names] AS folded FROM ${csv_records})
WHERE record_no > 1 AND starts_with(object_key, 'raw/streams/')
