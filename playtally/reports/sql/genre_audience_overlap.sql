WITH audiences AS (
    SELECT track_genre, user_id, count(*) OVER (PARTITION BY track_genre) AS listeners
    FROM (SELECT DISTINCT track_genre, user_id FROM ${enrich_plays} WHERE track_genre != 'unknown')
)
SELECT a.track_genre AS genre_a, b.track_genre AS genre_b, a.listeners AS listeners_a, b.listeners AS listeners_b,
       count(*) AS shared_listeners, count(*) / (a.listeners + b.listeners - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.track_genre < b.track_genre
GROUP BY genre_a, genre_b, listeners_a, listeners_b
