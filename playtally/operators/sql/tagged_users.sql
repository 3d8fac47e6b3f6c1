SELECT *, 'user' AS record_type FROM raw_users
