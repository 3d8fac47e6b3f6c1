SELECT DISTINCT track_id, track_genre, track_name FROM ${enrich_plays}
