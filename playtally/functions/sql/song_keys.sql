SELECT track_id, 'song_' || track_id AS uuid FROM ${clean_songs}
