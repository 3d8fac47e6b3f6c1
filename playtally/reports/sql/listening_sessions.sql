WITH marked AS (
    SELECT *, coalesce(epoch_us(listen_time)
                       - epoch_us(lag(listen_time) OVER (PARTITION BY user_id ORDER BY listen_time))
                       > 1800000000, true) AS opens
    FROM ${stream_rows}
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY user_id ORDER BY listen_time))::INT AS session_no FROM marked
)
SELECT user_id, session_no, min(listen_time) AS session_start, max(listen_time) AS session_end, count(*) AS plays,
       count(DISTINCT track_id) AS distinct_tracks, first(track_id ORDER BY listen_time, track_id) AS first_track_id
FROM numbered
GROUP BY ALL
