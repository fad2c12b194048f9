-- Inbox sales files with no ledger row, numbered in binary name order.
SELECT file_name, arrived_at,
       CAST(ROW_NUMBER() OVER (ORDER BY CAST(file_name AS BLOB)) AS BIGINT) AS batch_seq
FROM inbox_files i
WHERE starts_with(file_name, 'raw_sales') AND ends_with(file_name, '.csv')
  AND NOT EXISTS (SELECT 1 FROM etl_stats e WHERE e.file_name = i.file_name)
