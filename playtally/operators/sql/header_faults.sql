SELECT missing, extras, count(*) AS files FROM ${check_stream_headers} GROUP BY ALL
