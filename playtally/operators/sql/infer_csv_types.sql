WITH cells AS (
    SELECT object_key, record_no > 1 AS is_data, column_no::INT AS column_no, names[column_no] AS column_name,
           fields[column_no] AS value, coalesce(fields[column_no], '') IN ${na_tokens} AS missing
    FROM (SELECT *, generate_subscripts(names, 1) AS column_no FROM ${csv_records})
    WHERE ends_with(object_key, '.csv')
)
SELECT object_key, column_no, column_name, count(*) FILTER (is_data AND missing) AS missing_values,
       CASE WHEN bool_and(NOT missing AND regexp_full_match(value, ' *[+-]?[0-9]+ *')
                          AND try_cast(value AS BIGINT) IS NOT NULL) FILTER (is_data) THEN 'bigint'
            WHEN bool_and(missing OR regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'))
                 FILTER (is_data) THEN 'double'
            WHEN bool_and(missing OR lower(value) IN ('true', 'false')) FILTER (is_data) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM cells
GROUP BY object_key, column_no, column_name
