SELECT day, coalesce(user_country, 'unknown') AS user_country,
       CASE WHEN user_age BETWEEN 0 AND 119 THEN user_age // 10 * 10 ELSE -1 END AS age_decade,
       count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
       count(*) * 180000 AS total_listening_time_ms,
       count(*) * 180000 / count(DISTINCT user_id) AS avg_listening_time_ms
FROM ${plays_by_day} LEFT JOIN ${clean_users} USING (user_id)
GROUP BY ALL
