SELECT * EXCLUDE (rank) FROM ${ranked_songs} WHERE rank <= 3
