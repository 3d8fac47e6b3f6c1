WITH counts AS ${genre_play_counts}, earlier AS (
    SELECT days.day, track_genre, median(genre_count)::DOUBLE AS usual_count
    FROM (SELECT DISTINCT day FROM counts) AS days JOIN counts ON days.day - counts.day IN (7, 14, 21, 28)
    GROUP BY ALL
    HAVING count(*) >= 3
), scored AS (
    SELECT day, track_genre, coalesce(genre_count, 0) AS listen_count, usual_count,
           (listen_count - usual_count) / sqrt(4 * usual_count + pow(0.1 * usual_count, 2)) AS deviation
    FROM earlier LEFT JOIN counts USING (day, track_genre)
)
SELECT *, CASE WHEN deviation > 4 THEN 'spike' WHEN deviation < -4 THEN 'drop' ELSE 'usual' END AS verdict
FROM scored
