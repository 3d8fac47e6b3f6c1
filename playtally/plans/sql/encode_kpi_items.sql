WITH texts AS (
    SELECT struct_pack(kpi_type, day, track_genre, track_name) AS item, COLUMNS(*)::VARCHAR FROM ${kpi_items}
)
SELECT item.*, attribute, value_text,
       CASE WHEN attribute IN ('kpi_type', 'day', 'track_genre', 'track_name') THEN 'S' ELSE 'N' END AS tag
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (item)) INTO NAME attribute VALUE value_text)
