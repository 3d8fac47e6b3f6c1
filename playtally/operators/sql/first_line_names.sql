SELECT object_key,
       CASE WHEN line = '' THEN [] ELSE [
           CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
           FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] END AS names
FROM (SELECT object_key, regexp_replace(split_part(content, chr(10), 1), '\r$', '') AS line FROM inbox_files)
