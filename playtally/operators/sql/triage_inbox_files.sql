SELECT object_key, file_name,
       CASE WHEN NOT is_csv THEN 'ignored'
            WHEN NOT ok THEN 'rejected'
            WHEN known THEN 'archived'
            WHEN row_number() OVER (PARTITION BY file_name, ok ORDER BY modified_at DESC, object_key) > 1
                THEN 'superseded'
            ELSE 'load' END AS status
FROM ${screened_files}
