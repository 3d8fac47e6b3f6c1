SELECT user_id, user_name, user_age, user_country, created_at, loaded_at
FROM ${user_loads}
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY user_id)
