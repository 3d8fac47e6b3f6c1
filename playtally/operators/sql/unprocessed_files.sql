SELECT object_key, file_name, modified_at FROM ${screened_files} WHERE NOT known
