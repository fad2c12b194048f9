-- Ledger attempts per day and status.
SELECT CAST(processed_at AS DATE) AS day, status, CAST(COUNT(*) AS BIGINT) AS total
FROM etl_stats
GROUP BY CAST(processed_at AS DATE), status
