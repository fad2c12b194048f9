-- Pending files, their lines and bytes per arrival day.
WITH p AS (
    SELECT file_name, arrived_at, size_bytes FROM inbox_files i
    WHERE starts_with(file_name, 'raw_sales') AND ends_with(file_name, '.csv')
      AND NOT EXISTS (SELECT 1 FROM etl_stats e WHERE e.file_name = i.file_name)
), l AS (
    SELECT file_name, COUNT(*) AS n FROM raw_sales WHERE file_name IN (SELECT file_name FROM p) GROUP BY file_name
)
SELECT CAST(p.arrived_at AS DATE) AS day,
       CAST(COUNT(*) AS BIGINT) AS files,
       CAST(COALESCE(SUM(l.n), 0) AS BIGINT) AS lines,
       CAST(SUM(p.size_bytes) AS BIGINT) AS bytes,
       MIN(p.arrived_at) AS oldest_arrival
FROM p LEFT JOIN l ON p.file_name = l.file_name
GROUP BY CAST(p.arrived_at AS DATE)
