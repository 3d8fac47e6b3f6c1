SELECT day, track_genre, count(*) AS genre_count FROM ${enrich_plays} GROUP BY ALL
