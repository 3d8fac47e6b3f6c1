SELECT user_id, track_id, 'stream_' || user_id || '_' || track_id AS uuid FROM ${stream_rows}
