WITH merged AS (
    SELECT user_id, track_id, listen_time, bool_and(is_new) AS is_new
    FROM (SELECT *, false AS is_new FROM ${stream_rows}
          UNION ALL BY NAME
          SELECT *, true AS is_new FROM ${clean_streams})
    GROUP BY ALL
)
SELECT listen_time::DATE AS day, coalesce(track_genre, 'unknown') AS track_genre, count(*) AS listen_count,
       count(*) FILTER (is_new) AS new_plays, count(DISTINCT user_id) AS unique_listeners
FROM merged LEFT JOIN ${clean_songs} USING (track_id)
GROUP BY ALL
