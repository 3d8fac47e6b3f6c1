WITH play_rows AS (SELECT * FROM raw_streams), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN coalesce(raw_user_id, '') = '' THEN 'null_user_id' WHEN user_id IS NULL THEN 'bad_user_id' END,
        CASE WHEN track_id IS NULL THEN 'null_track_id' END,
        CASE WHEN coalesce(raw_listen_time, '') = '' THEN 'null_listen_time'
             WHEN listen_time IS NULL THEN 'bad_listen_time' END) AS reasons
    FROM ${typed_play_rows}
)
SELECT source_file, raw_user_id AS user_id, raw_track_id AS track_id, raw_listen_time AS listen_time, reasons
FROM judged
WHERE reasons != ''
