WITH objects AS (
    SELECT 'inbox' AS area, object_key, file_name, modified_at, strlen(content) AS size_bytes FROM ${inbox_objects}
    UNION ALL
    SELECT 'archive', object_key, file_name, modified_at, NULL FROM ${archive_objects}
)
SELECT *, left(object_key, length(object_key) - length(file_name)) AS folder,
       row_number() OVER (PARTITION BY area, folder ORDER BY modified_at DESC, object_key) = 1 AS is_newest
FROM objects
WHERE NOT ends_with(object_key, '/')
