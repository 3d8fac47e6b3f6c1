SELECT * REPLACE (make_timestamp(epoch_us(listen_time)) AS listen_time) FROM play_history
