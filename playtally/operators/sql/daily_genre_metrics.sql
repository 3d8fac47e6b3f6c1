SELECT day, track_genre, count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
       sum(duration_ms)::BIGINT AS total_listening_time_ms,
       total_listening_time_ms / unique_listeners AS avg_listening_time_ms
FROM ${enrich_plays}
GROUP BY day, track_genre
