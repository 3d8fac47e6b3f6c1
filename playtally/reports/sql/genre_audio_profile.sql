SELECT date_trunc('week', day)::DATE AS week_start, coalesce(track_genre, 'unknown') AS track_genre, count(*) AS plays,
       avg(danceability) AS avg_danceability, avg(energy) AS avg_energy, avg(valence) AS avg_valence,
       avg(tempo) AS avg_tempo, avg(popularity) AS avg_popularity, avg(explicit::INT) AS explicit_share
FROM ${plays_by_day} LEFT JOIN ${clean_songs} USING (track_id)
GROUP BY ALL
