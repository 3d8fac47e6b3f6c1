SELECT object_key, modified_at FROM ${screened_files} ORDER BY modified_at DESC, object_key LIMIT 1
