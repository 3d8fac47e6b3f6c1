WITH loads AS (
    SELECT source_file AS file_name, count(*) AS stored, count(DISTINCT (user_id, track_id, listen_time)) AS different
    FROM play_history GROUP BY ALL
), archived AS (
    SELECT file_name, count(*) AS copies, min(modified_at) AS first_archived
    FROM ${archive_objects} WHERE file_name != '' GROUP BY ALL
)
SELECT file_name, coalesce(stored, 0) AS stored_rows, coalesce(stored - different, 0) AS repeated_rows,
       coalesce(copies, 0) AS archive_copies, first_archived,
       CASE WHEN copies IS NULL THEN 'not_archived' WHEN stored IS NULL THEN 'no_rows'
            WHEN copies > 1 THEN 'archived_again' ELSE 'ok' END AS status
FROM loads FULL JOIN archived USING (file_name)
