WITH members AS (
    SELECT user_id, date_trunc('week', created_at)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM ${clean_users}
)
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS weeks_since_signup, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM ${plays_by_day} JOIN members USING (user_id)
WHERE day >= cohort_week
GROUP BY cohort_week, weeks_since_signup, cohort_size
