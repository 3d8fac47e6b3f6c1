WITH listed AS (
    SELECT track_id, count(*) AS catalog_rows,
           count(DISTINCT track_genre) + bool_or(track_genre IS NULL)::INT AS genres,
           count(DISTINCT track_name) + bool_or(track_name IS NULL)::INT AS titles
    FROM ${typed_songs}
    WHERE track_id IS NOT NULL
    GROUP BY track_id
)
SELECT listed.*, track_genre AS kept_genre, track_name AS kept_title,
       (SELECT count(*) FROM ${stream_rows} p WHERE p.track_id = listed.track_id) AS plays
FROM listed LEFT JOIN ${clean_songs} USING (track_id)
WHERE genres > 1 OR titles > 1
