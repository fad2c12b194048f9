-- Attempts, latest status and whether each ledgered file ever loaded.
WITH r AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY processed_at DESC, id DESC) AS rn,
           COUNT(*) OVER (PARTITION BY file_name) AS n,
           BOOL_OR(status = 'success') OVER (PARTITION BY file_name) AS ever
    FROM etl_stats
)
SELECT file_name, CAST(n AS BIGINT) AS attempts, status AS last_status,
       processed_at AS last_processed_at, ever AS ever_succeeded
FROM r WHERE rn = 1
