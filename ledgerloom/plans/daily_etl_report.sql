-- The load report of the ledger's latest day.
WITH d AS (SELECT MAX(CAST(processed_at AS DATE)) AS day FROM etl_stats),
c AS (
    SELECT COUNT(*) FILTER (WHERE e.status = 'success') AS s, COUNT(*) FILTER (WHERE e.status = 'failed') AS f
    FROM etl_stats e, d WHERE CAST(e.processed_at AS DATE) = d.day
)
SELECT d.day AS report_date, CAST(s AS BIGINT) AS successes, CAST(f AS BIGINT) AS failures,
       CAST(s + f AS BIGINT) AS total, f = 0 AS healthy
FROM d, c
