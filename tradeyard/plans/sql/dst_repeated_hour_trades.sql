-- uses: curation
SELECT trade_id, xid, timestamp_eastern FROM rebuilt
WHERE CAST(timezone('America/New_York', timezone('America/New_York', timestamp_eastern) + INTERVAL 1 HOUR) AS TIMESTAMP) = timestamp_eastern
   OR CAST(timezone('America/New_York', timezone('America/New_York', timestamp_eastern) - INTERVAL 1 HOUR) AS TIMESTAMP) = timestamp_eastern
