SELECT object_key, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
FROM ${first_line_names}
