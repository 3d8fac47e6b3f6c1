WITH play_rows AS (SELECT * FROM raw_streams), judged AS (
    SELECT *, user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL AS sound FROM ${typed_play_rows}
)
SELECT source_file, count(*) AS rows_read, count(*) FILTER (NOT sound) AS rows_rejected,
       count(DISTINCT (user_id, track_id, listen_time)) FILTER (sound) AS rows_kept,
       rows_read - rows_rejected - rows_kept AS rows_repeated,
       min(listen_time) FILTER (sound) AS first_listen, max(listen_time) FILTER (sound) AS last_listen,
       count(DISTINCT listen_time::DATE) FILTER (sound) AS days_touched
FROM judged
GROUP BY source_file
