SELECT kpi_type, day, track_genre, track_name, uuid FROM ${daily_kpi_job}
