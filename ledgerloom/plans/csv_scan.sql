-- Lines of readable inbox sales files as text, missing-value tokens read as null.
WITH na AS (
    -- The missing-value tokens, matched exactly.
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A']) AS t
), f AS (
    SELECT file_name FROM inbox_files
    WHERE starts_with(file_name, 'raw_sales') AND ends_with(file_name, '.csv') AND header IS NOT NULL
)
SELECT r.file_name, r.line_no,
       CASE WHEN r.transaction_id IN (SELECT t FROM na) THEN NULL ELSE r.transaction_id END AS transaction_id,
       CASE WHEN r.transaction_date IN (SELECT t FROM na) THEN NULL ELSE r.transaction_date END AS transaction_date,
       CASE WHEN r.customer_id IN (SELECT t FROM na) THEN NULL ELSE r.customer_id END AS customer_id,
       CASE WHEN r.first_name IN (SELECT t FROM na) THEN NULL ELSE r.first_name END AS first_name,
       CASE WHEN r.city IN (SELECT t FROM na) THEN NULL ELSE r.city END AS city,
       CASE WHEN r.email IN (SELECT t FROM na) THEN NULL ELSE r.email END AS email,
       CASE WHEN r.product_id IN (SELECT t FROM na) THEN NULL ELSE r.product_id END AS product_id,
       CASE WHEN r.product_name IN (SELECT t FROM na) THEN NULL ELSE r.product_name END AS product_name,
       CASE WHEN r.product_category IN (SELECT t FROM na) THEN NULL ELSE r.product_category END AS product_category,
       CASE WHEN r.price IN (SELECT t FROM na) THEN NULL ELSE r.price END AS price,
       CASE WHEN r.quantity IN (SELECT t FROM na) THEN NULL ELSE r.quantity END AS quantity,
       CASE WHEN r.load_timestamp IN (SELECT t FROM na) THEN NULL ELSE r.load_timestamp END AS load_timestamp,
       r.field_count
FROM raw_sales r JOIN f ON r.file_name = f.file_name
