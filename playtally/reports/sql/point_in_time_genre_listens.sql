WITH plays AS (
    SELECT user_id, track_id, listen_time FROM ${stream_rows}
    UNION ALL
    SELECT user_id, track_id, listen_time FROM ${clean_streams}
)
SELECT listen_time::DATE AS day, coalesce(track_genre, 'unknown') AS track_genre, count(*) AS listen_count,
       count(DISTINCT user_id) AS unique_listeners
FROM plays LEFT JOIN ${song_change_history} AS versions
    ON plays.track_id = versions.track_id
    AND epoch_us(listen_time) >= coalesce(epoch_us(valid_from), -1e18::BIGINT)
    AND epoch_us(listen_time) < coalesce(epoch_us(valid_to), 1e18::BIGINT)
GROUP BY ALL
