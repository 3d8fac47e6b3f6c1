WITH counts AS (
    SELECT day, (loaded_on - day)::INT AS days_late, count(*) AS plays
    FROM ${plays_by_day}
    LEFT JOIN (SELECT file_name AS source_file, min(modified_at)::DATE AS loaded_on
               FROM ${archive_objects} GROUP BY ALL)
    USING (source_file)
    GROUP BY ALL
)
SELECT *, (SELECT sum(plays) FILTER (days_late <= c.days_late) / sum(plays)
           FROM counts WHERE day = c.day) AS loaded_share
FROM counts c
