SELECT day, track_genre, unique_listeners FROM ${daily_genre_metrics}
