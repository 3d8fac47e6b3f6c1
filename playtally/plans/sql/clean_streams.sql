WITH play_rows AS (SELECT * FROM raw_streams)
SELECT * FROM ${clean_play_rows}
