WITH counts AS (
    SELECT date_trunc('week', day)::DATE AS week_start, coalesce(user_country, 'unknown') AS user_country, track_genre,
           count(*) AS plays
    FROM ${enrich_plays} LEFT JOIN ${clean_users} USING (user_id)
    GROUP BY ALL
)
SELECT *,
       (row_number() OVER (PARTITION BY week_start, user_country ORDER BY plays DESC, track_genre))::INT AS genre_rank,
       plays / sum(plays) OVER (PARTITION BY week_start, user_country) AS share,
       share * sum(plays) OVER (PARTITION BY week_start)
             / sum(plays) OVER (PARTITION BY week_start, track_genre) AS lift
FROM counts
QUALIFY genre_rank <= 5
