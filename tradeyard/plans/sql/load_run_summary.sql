-- uses: curation
SELECT 'SUCCESS' AS status, 'INCREMENTAL' AS load_type, CAST(count(*) AS BIGINT) AS files_processed
FROM trade_files WHERE object_key NOT IN (SELECT file_name FROM load_ledger)
