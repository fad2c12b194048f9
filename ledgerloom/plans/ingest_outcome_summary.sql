-- Files of each ingest run by the outcome and reason of their last attempt in it.
WITH attempts AS (
    SELECT r.run_id, s.*, min(s.processed_at) OVER (PARTITION BY r.run_id) AS started_at,
           row_number() OVER (PARTITION BY r.run_id, s.file_name ORDER BY s.processed_at DESC, s.id DESC) AS back
    FROM etl_stats s LEFT JOIN ingest_runs r ON r.ledger_id = s.id
)
SELECT run_id, started_at, status AS outcome, coalesce(error_message, '') AS reason, count(*) AS files
FROM attempts WHERE back = 1
GROUP BY ALL
