WITH credits AS (SELECT DISTINCT track_id, trim(unnest(string_split(artists, ';')), ' ') AS artist FROM ${clean_songs})
SELECT day, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT track_id) AS tracks,
       (row_number() OVER (PARTITION BY day ORDER BY plays DESC, artist))::INT AS artist_rank
FROM ${plays_by_day} JOIN credits USING (track_id)
WHERE artist != ''
GROUP BY day, artist
QUALIFY artist_rank <= 10
