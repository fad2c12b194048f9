-- Transaction date of every scanned line, read strictly as eight digits yyyyMMdd.
WITH f AS (
    SELECT file_name FROM inbox_files
    WHERE starts_with(file_name, 'raw_sales') AND ends_with(file_name, '.csv') AND header IS NOT NULL
)
SELECT r.file_name, r.line_no,
       CASE WHEN regexp_full_match(r.transaction_date, '[0-9]{8}')
            THEN CAST(try_strptime(r.transaction_date, '%Y%m%d') AS DATE) END AS transaction_date
FROM raw_sales r JOIN f ON r.file_name = f.file_name
