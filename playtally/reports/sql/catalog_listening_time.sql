SELECT day, track_genre, count(*) AS listen_count, count(*) FILTER (is_fallback) AS fallback_plays,
       sum(time_ms)::BIGINT AS total_listening_time_ms, sum(time_ms) / count(DISTINCT user_id) AS avg_listening_time_ms
FROM ${plays_with_durations}
GROUP BY ALL
