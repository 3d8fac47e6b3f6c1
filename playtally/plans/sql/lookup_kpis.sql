WITH items AS ${kpi_items}
SELECT 'one_day' AS request, * FROM items WHERE day = '2024-06-25'
UNION ALL
SELECT 'genre_series', * FROM items
WHERE kpi_type IN ('listen_count', 'unique_listeners') AND track_genre = 'rock'
  AND day BETWEEN '2024-06-01' AND '2024-06-30'
UNION ALL
SELECT 'week_charts', * FROM items
WHERE kpi_type IN ('top_3_songs', 'top_5_genres') AND day BETWEEN '2024-06-24' AND '2024-06-30'
