SELECT *, row_number() OVER (PARTITION BY day, track_genre ORDER BY play_count DESC, track_name) AS rank
FROM ${song_play_counts}
