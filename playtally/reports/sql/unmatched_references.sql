WITH user_rows AS (SELECT * FROM raw_users), unmatched AS (
    SELECT 'track' AS kind, track_id AS missing_id,
           track_id IN (SELECT track_id FROM ${typed_songs}) AS listed, listen_time
    FROM ${stream_rows} ANTI JOIN ${clean_songs} USING (track_id)
    UNION ALL
    SELECT 'user', user_id::VARCHAR, user_id IN (SELECT user_id FROM ${typed_user_rows}), listen_time
    FROM ${stream_rows} ANTI JOIN ${clean_users} USING (user_id)
)
SELECT kind, missing_id, CASE WHEN listed THEN 'dropped' ELSE 'never_listed' END AS cause, count(*) AS plays,
       min(listen_time) AS first_listen, max(listen_time) AS last_listen
FROM unmatched
GROUP BY ALL
