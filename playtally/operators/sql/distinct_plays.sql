SELECT source_file, user_id, track_id, listen_time FROM ${clean_streams}
