WITH RECURSIVE songs AS ${clean_songs}, links AS (
    SELECT a.track_id, b.track_id AS other
    FROM songs a JOIN songs b USING (artists)
    WHERE artists != ''
      AND (a.track_name = b.track_name OR (a.duration_ms > 0 AND a.duration_ms = b.duration_ms AND a.tempo = b.tempo))
), reachable AS (
    SELECT track_id, track_id AS other FROM songs
    UNION
    SELECT r.track_id, l.other FROM reachable r JOIN links l ON l.track_id = r.other
)
SELECT track_id, group_id, count(*) OVER whole AS group_size, coalesce(sum(plays) OVER whole, 0)::BIGINT AS group_plays
FROM (SELECT track_id, min(other) AS group_id FROM reachable GROUP BY ALL)
LEFT JOIN (SELECT track_id, count(*) AS plays FROM ${stream_rows} GROUP BY ALL) USING (track_id)
WINDOW whole AS (PARTITION BY group_id)
