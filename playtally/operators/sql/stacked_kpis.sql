SELECT 'listen_count' AS kpi_type, * FROM ${listen_count}
UNION ALL BY NAME SELECT 'unique_listeners' AS kpi_type, * FROM ${unique_listeners}
UNION ALL BY NAME SELECT 'total_listening_time_ms' AS kpi_type, * FROM ${total_listening_time}
UNION ALL BY NAME SELECT 'avg_listening_time_ms' AS kpi_type, * FROM ${avg_listening_time}
UNION ALL BY NAME SELECT 'top_3_songs' AS kpi_type, * FROM ${top_3_songs}
UNION ALL BY NAME SELECT 'top_5_genres' AS kpi_type, * FROM ${top_5_genres}
