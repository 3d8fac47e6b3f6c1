SELECT sha256(CASE WHEN track_name IS NULL THEN to_json(struct_pack(kpi_type, day, track_genre))
                   ELSE to_json(struct_pack(kpi_type, day, track_genre, track_name)) END) AS uuid, *
FROM ${kpi_items}
