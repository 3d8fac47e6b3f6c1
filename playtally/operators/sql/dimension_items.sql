SELECT *, 'song_' || track_id AS uuid FROM ${clean_songs}
UNION ALL BY NAME
SELECT *, 'user_' || user_id AS uuid FROM ${clean_users}
