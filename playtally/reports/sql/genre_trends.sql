WITH counts AS ${ranked_genres}
SELECT day, track_genre, genre_count AS listen_count, genre_count / sum(genre_count) OVER (PARTITION BY day) AS share,
       rank AS genre_rank,
       genre_count - coalesce((SELECT genre_count FROM counts WHERE track_genre = c.track_genre AND day = c.day - 1), 0)
           AS day_change,
       (SELECT sum(genre_count) / 7 FROM counts WHERE track_genre = c.track_genre AND day BETWEEN c.day - 6 AND c.day)
           AS avg_7d
FROM counts c
