SELECT object_key, size_bytes, landed_at FROM landed_files
WHERE starts_with(object_key, 'raw/') AND suffix(object_key, '.csv')
