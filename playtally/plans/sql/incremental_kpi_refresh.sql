WITH refreshed AS (
    WITH counted_plays AS (SELECT * FROM ${stream_rows} UNION ALL BY NAME SELECT * FROM ${clean_streams}),
         known_songs AS ${clean_songs}
    SELECT * FROM ${items_of_plays}
), sides AS (
    SELECT *, coalesce(listen_count, unique_listeners, total_listening_time_ms, avg_listening_time_ms,
                       play_count, genre_count)::DOUBLE AS value
    FROM (SELECT false AS is_new, * FROM ${kpi_items} UNION ALL BY NAME SELECT true AS is_new, * FROM refreshed)
), compared AS (
    SELECT kpi_type, day, track_genre, track_name,
           max(value) FILTER (NOT is_new) AS old_value, max(value) FILTER (is_new) AS new_value
    FROM sides GROUP BY ALL
)
SELECT *, CASE WHEN old_value IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM compared
WHERE old_value IS DISTINCT FROM new_value
