-- Adjacent product versions whose price differs.
WITH v AS (
    SELECT product_id, start_date, price,
           LAG(price) OVER (PARTITION BY product_id ORDER BY start_date, end_date NULLS LAST, product_sk) AS old_price
    FROM dim_product
)
SELECT product_id, CAST(start_date AS DATE) AS changed_on, old_price, price AS new_price,
       CAST(price - old_price AS DOUBLE) / CAST(old_price AS DOUBLE) * 100 AS pct_change
FROM v WHERE old_price IS NOT NULL AND old_price <> price
