SELECT *, (row_number() OVER (PARTITION BY day ORDER BY genre_count DESC, track_genre))::INT AS rank
FROM ${genre_play_counts}
