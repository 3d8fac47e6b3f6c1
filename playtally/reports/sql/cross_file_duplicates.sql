SELECT user_id, track_id, listen_time, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(source_file) AS first_file
FROM (SELECT * FROM ${stream_rows} UNION ALL BY NAME SELECT * FROM ${clean_streams})
GROUP BY ALL
HAVING copies > 1
