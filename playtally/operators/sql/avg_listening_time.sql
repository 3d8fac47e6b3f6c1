SELECT day, track_genre, avg_listening_time_ms FROM ${daily_genre_metrics}
