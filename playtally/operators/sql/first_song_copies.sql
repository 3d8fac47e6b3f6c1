SELECT track_id, track_name, track_genre FROM ${append_song_loads}
