-- Every non-empty record of the waiting files as a list of values, beside its file's header.
WITH files AS (
    SELECT object_key,
           [regexp_replace(record, '\r$', '')
            FOR record IN regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^\n])+')
            IF record != chr(13)] AS records
    FROM inbox_files
), split AS (
    SELECT object_key, record_no,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT object_key, generate_subscripts(records, 1) AS record_no, unnest(records) AS record FROM files)
)
SELECT *, first(fields) OVER (PARTITION BY object_key ORDER BY record_no) AS names FROM split
