SELECT raw_created_at AS created_at, created_at AS parsed
FROM (WITH user_rows AS (SELECT *, created_at AS raw_created_at FROM raw_users) SELECT * FROM ${typed_user_rows})
