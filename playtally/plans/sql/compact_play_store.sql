SELECT listen_time::DATE AS day, source_file, count(*) AS stored_rows,
       count(*) FILTER (record_type = 'stream') AS stream_rows,
       count(DISTINCT user_id) AS users, count(DISTINCT track_id) AS tracks,
       min(listen_time) AS first_listen, max(listen_time) AS last_listen
FROM ${stored_plays}
GROUP BY ALL
