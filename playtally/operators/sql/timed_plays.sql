SELECT user_id, track_id, listen_time, day, 180000::BIGINT AS duration_ms FROM ${plays_by_day}
