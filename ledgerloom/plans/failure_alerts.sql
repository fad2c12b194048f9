-- Failed attempts of the ledger's latest day.
SELECT e.id, e.file_name, e.error_message, e.processed_at
FROM etl_stats e
WHERE e.status = 'failed'
  AND CAST(e.processed_at AS DATE) = (SELECT MAX(CAST(processed_at AS DATE)) FROM etl_stats)
