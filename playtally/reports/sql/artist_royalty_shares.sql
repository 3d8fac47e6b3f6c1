WITH credits AS (
    SELECT DISTINCT track_id, trim(name, ' ') AS artist
    FROM (SELECT track_id, unnest(string_split(artists, ';')) AS name FROM ${clean_songs})
    WHERE trim(name, ' ') != ''
), paid AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY month) AS of_month,
           1 / count(*) OVER (PARTITION BY month, user_id)
             / count(DISTINCT user_id) OVER (PARTITION BY month) AS of_fees
    FROM (SELECT DISTINCT date_trunc('month', day)::DATE AS month, user_id, track_id, listen_time FROM ${plays_by_day})
    WHERE track_id IN (SELECT track_id FROM credits)
)
SELECT month, artist, sum(part) AS credited_plays, sum(part * of_month) AS pro_rata_share,
       sum(part * of_fees) AS user_centric_share
FROM paid JOIN (SELECT *, 1 / count(*) OVER (PARTITION BY track_id) AS part FROM credits) USING (track_id)
GROUP BY ALL
