WITH user_rows AS (SELECT *, NULL AS loaded_at FROM raw_users)
SELECT * EXCLUDE (loaded_at) FROM ${clean_user_rows}
