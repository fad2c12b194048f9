-- Successes, failures and a verdict for every day of the ledger's span.
WITH span AS (
    SELECT MIN(CAST(processed_at AS DATE)) AS lo, MAX(CAST(processed_at AS DATE)) AS hi FROM etl_stats
), days AS (
    SELECT CAST(d AS DATE) AS day FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
), c AS (
    SELECT CAST(processed_at AS DATE) AS day,
           COUNT(*) FILTER (WHERE status = 'success') AS s,
           COUNT(*) FILTER (WHERE status = 'failed') AS f
    FROM etl_stats GROUP BY 1
)
SELECT days.day,
       CAST(COALESCE(s, 0) AS BIGINT) AS successes,
       CAST(COALESCE(f, 0) AS BIGINT) AS failures,
       CAST(COALESCE(s, 0) + COALESCE(f, 0) AS BIGINT) AS total,
       COALESCE(f, 0) = 0 AS healthy
FROM days LEFT JOIN c ON days.day = c.day
