SELECT * FROM ${unique_listeners} JOIN ${total_listening_time} USING (day, track_genre)
