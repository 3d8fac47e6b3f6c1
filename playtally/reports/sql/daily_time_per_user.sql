SELECT day, count(*) AS listeners, sum(time_ms)::BIGINT AS total_listening_time_ms,
       avg(time_ms) AS avg_time_per_user_ms,
       median(time_ms) AS median_time_per_user_ms, max(time_ms) AS max_time_per_user_ms
FROM (SELECT day, user_id, count(*) * 180000 AS time_ms FROM ${plays_by_day} GROUP BY ALL)
GROUP BY day
