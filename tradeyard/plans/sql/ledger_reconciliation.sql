SELECT l.file_name, CASE WHEN f.object_key IS NULL THEN 'missing_object' ELSE 'changed_after_load' END AS issue
FROM load_ledger l LEFT JOIN landed_files f ON f.object_key = l.file_name
WHERE f.object_key IS NULL OR f.landed_at > l.load_time
