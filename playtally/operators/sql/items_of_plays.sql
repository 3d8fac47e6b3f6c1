-- Reads `counted_plays` and `known_songs`, which the enclosing statement defines.
WITH labelled AS (
    SELECT user_id, listen_time::DATE AS day, coalesce(track_genre, 'unknown') AS track_genre,
           coalesce(track_name, 'unknown_song') AS track_name
    FROM counted_plays LEFT JOIN known_songs USING (track_id)
), genres AS (
    SELECT day, track_genre, count(*) AS plays, count(DISTINCT user_id) AS users,
           plays * 18000000 // users AS hundredths, plays * 18000000 % users * 2 AS twice_rest
    FROM labelled GROUP BY day, track_genre
), titles AS (
    SELECT day, track_genre, track_name, count(*) AS play_count FROM labelled GROUP BY ALL
)
SELECT 'listen_count' AS kpi_type, day, track_genre, plays AS listen_count FROM genres
UNION ALL BY NAME
SELECT 'unique_listeners' AS kpi_type, day, track_genre, users AS unique_listeners FROM genres
UNION ALL BY NAME
SELECT 'total_listening_time_ms' AS kpi_type, day, track_genre, plays * 180000 AS total_listening_time_ms FROM genres
UNION ALL BY NAME
SELECT 'avg_listening_time_ms' AS kpi_type, day, track_genre,
       (hundredths + (twice_rest + hundredths % 2 > users)::INT) / 100 AS avg_listening_time_ms
FROM genres
UNION ALL BY NAME
SELECT 'top_3_songs' AS kpi_type, * FROM titles
QUALIFY row_number() OVER (PARTITION BY day, track_genre ORDER BY play_count DESC, track_name) <= 3
UNION ALL BY NAME
SELECT 'top_5_genres' AS kpi_type, day, track_genre, plays AS genre_count FROM genres
QUALIFY row_number() OVER (PARTITION BY day ORDER BY plays DESC, track_genre) <= 5
