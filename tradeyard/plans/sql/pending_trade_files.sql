-- uses: curation
SELECT object_key, size_bytes, landed_at FROM trade_files
WHERE object_key NOT IN (SELECT file_name FROM load_ledger)
