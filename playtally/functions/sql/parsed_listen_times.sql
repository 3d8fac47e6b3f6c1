WITH play_rows AS (SELECT * FROM raw_streams)
SELECT raw_listen_time AS listen_time, listen_time AS parsed FROM ${typed_play_rows}
