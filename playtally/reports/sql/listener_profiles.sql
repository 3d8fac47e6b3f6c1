WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, track_genre) AS genre_plays,
              count(*) OVER (PARTITION BY user_id, track_id) AS track_plays
    FROM ${enrich_plays}
)
SELECT user_id, count(*) AS plays, count(DISTINCT day) AS active_days, count(DISTINCT track_id) AS distinct_tracks,
       count(DISTINCT track_genre) AS distinct_genres,
       min(listen_time) AS first_listen, max(listen_time) AS last_listen,
       first(track_genre ORDER BY genre_plays DESC, track_genre) AS top_genre,
       first(track_id ORDER BY track_plays DESC, track_id) AS top_track_id, user_country, account_age_days
FROM counted LEFT JOIN ${clean_users} USING (user_id)
GROUP BY ALL
