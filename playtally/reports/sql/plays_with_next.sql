SELECT *, lead(track_id) OVER in_order AS next_track_id,
       epoch_us(lead(listen_time) OVER in_order) - epoch_us(listen_time) AS gap_micros
FROM (SELECT DISTINCT user_id, track_id, listen_time FROM ${stream_rows})
WINDOW in_order AS (PARTITION BY user_id ORDER BY listen_time, track_id)
