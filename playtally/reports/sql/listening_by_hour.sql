SELECT track_genre, isodow(day)::INT AS weekday, hour(listen_time)::INT AS hour_of_day, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, count(*) / sum(count(*)) OVER (PARTITION BY track_genre) AS genre_share
FROM ${enrich_plays}
GROUP BY track_genre, weekday, hour_of_day
