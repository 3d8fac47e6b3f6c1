SELECT day, track_genre, count(*) AS listen_count, count(*) FILTER (suspect IS NULL) AS organic_listen_count,
       count(DISTINCT user_id) AS unique_listeners,
       count(DISTINCT user_id) FILTER (suspect IS NULL) AS organic_listeners, count(suspect) / count(*) AS suspect_share
FROM ${enrich_plays} LEFT JOIN (SELECT *, true AS suspect FROM ${suspect_days}) USING (user_id, day)
GROUP BY day, track_genre
