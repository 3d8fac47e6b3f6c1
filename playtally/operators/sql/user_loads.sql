WITH user_rows AS (
    SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at) FROM user_updates
    UNION ALL BY NAME
    SELECT * FROM raw_users
)
SELECT * FROM ${clean_user_rows}
