SELECT day, track_genre, track_name, count(*) AS play_count FROM ${enrich_plays} GROUP BY ALL
