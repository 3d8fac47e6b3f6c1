SELECT period, period_start, track_genre, count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
       count(*) * 180000 AS total_listening_time_ms,
       count(*) * 180000 / count(DISTINCT user_id) AS avg_listening_time_ms
FROM ${plays_by_period}
GROUP BY ALL
