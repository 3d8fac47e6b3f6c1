SELECT * EXCLUDE (rank) FROM ${ranked_genres} WHERE rank <= 5
