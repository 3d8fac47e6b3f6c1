WITH differences AS (
    SELECT object_key,
           [name FOR name IN ['listen_time', 'track_id', 'user_id'] IF NOT list_contains(names, name)] AS absent,
           [name FOR name IN list_distinct(names) IF name NOT IN ('user_id', 'track_id', 'listen_time')] AS surplus
    FROM ${first_line_names}
    WHERE starts_with(object_key, 'raw/streams/')
)
SELECT object_key, coalesce(array_to_string(absent, '|'), '') AS missing,
       coalesce(array_to_string(list_sort(surplus), '|'), '') AS extras, len(absent) + len(surplus) = 0 AS ok
FROM differences
