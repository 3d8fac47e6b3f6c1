SELECT user_id, track_id, listen_time, artists, album_name, popularity
FROM ${stream_rows} LEFT JOIN ${clean_songs} USING (track_id)
