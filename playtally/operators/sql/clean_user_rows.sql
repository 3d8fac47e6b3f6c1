SELECT *, (DATE '2024-07-15' - created_at)::INT AS account_age_days, 'user' AS record_type
FROM ${typed_user_rows}
WHERE user_id IS NOT NULL AND user_name IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loaded_at, user_id ORDER BY created_at, user_name, user_age, user_country) = 1
