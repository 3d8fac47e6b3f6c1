WITH daily AS (
    SELECT day, track_id, count(DISTINCT user_id) AS listeners FROM ${plays_by_day} GROUP BY ALL
), compared AS (
    SELECT d.day, d.track_id, d.listeners, coalesce(sum(p.listeners), 0)::BIGINT AS prior_listeners
    FROM daily d LEFT JOIN daily p ON p.track_id = d.track_id AND p.day BETWEEN d.day - 7 AND d.day - 1
    GROUP BY ALL
)
SELECT *, 7 * listeners / (prior_listeners + 7) AS growth,
       (row_number() OVER (PARTITION BY day ORDER BY growth DESC, listeners DESC, track_id))::INT AS trend_rank
FROM compared
QUALIFY trend_rank <= 20
