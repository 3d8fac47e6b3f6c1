SELECT day, track_genre, listen_count FROM ${daily_genre_metrics}
