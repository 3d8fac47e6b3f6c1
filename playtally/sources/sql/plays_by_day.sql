SELECT user_id, track_id, listen_time, listen_time::DATE AS day, source_file FROM ${stream_rows}
