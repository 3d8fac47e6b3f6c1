-- A value is unparseable if it is present in the raw table but null in the typed one.
WITH play_rows AS (SELECT * FROM raw_streams), user_rows AS (SELECT * FROM raw_users), cells AS (
    SELECT 'streams' AS dataset, column_name, value
    FROM raw_streams UNPIVOT INCLUDE NULLS (value FOR column_name IN (user_id, track_id, listen_time))
    UNION ALL SELECT 'songs', * FROM raw_songs UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'users', * FROM raw_users UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT 'streams' AS dataset, count(COLUMNS(*)) FROM ${typed_play_rows}
    UNION ALL BY NAME SELECT 'songs' AS dataset, count(COLUMNS(*)) FROM ${typed_songs}
    UNION ALL BY NAME SELECT 'users' AS dataset, count(COLUMNS(*)) FROM ${typed_user_rows}
)
SELECT dataset, column_name, count(*) AS total_rows, count(*) - count(value) AS null_values,
       count(*) FILTER (is_na) AS na_values, greatest(count(value) - na_values - parsed, 0) AS unparseable_values,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
FROM (SELECT *, value IN ${na_tokens} AS is_na FROM cells)
JOIN (UNPIVOT typed ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE parsed) USING (dataset, column_name)
GROUP BY dataset, column_name, parsed
