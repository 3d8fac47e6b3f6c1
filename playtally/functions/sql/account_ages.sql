SELECT user_id, created_at, account_age_days FROM ${clean_users}
