SELECT day, track_genre, total_listening_time_ms FROM ${daily_genre_metrics}
