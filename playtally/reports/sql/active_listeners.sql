WITH activity AS (SELECT DISTINCT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day FROM ${plays_by_day})
SELECT d.day, count(DISTINCT user_id) FILTER (a.day = d.day) AS active_1d,
       count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS active_7d, count(DISTINCT user_id) AS active_28d,
       count(DISTINCT user_id) FILTER (first_day = d.day) AS new_listeners, active_1d / active_28d AS stickiness
FROM (SELECT DISTINCT day FROM activity) d JOIN activity a ON a.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day
