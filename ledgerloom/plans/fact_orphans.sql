-- Facts whose bound customer or product version is missing or does not cover the sale date.
WITH j AS (
    SELECT f.sale_id,
           c.customer_sk IS NOT NULL AS customer_found,
           CASE WHEN c.customer_sk IS NULL THEN NULL
                ELSE c.start_date <= CAST(f.sale_date AS TIMESTAMP)
                     AND (c.end_date IS NULL OR CAST(f.sale_date AS TIMESTAMP) < c.end_date) END AS customer_covers,
           p.product_sk IS NOT NULL AS product_found,
           CASE WHEN p.product_sk IS NULL THEN NULL
                ELSE p.start_date <= CAST(f.sale_date AS TIMESTAMP)
                     AND (p.end_date IS NULL OR CAST(f.sale_date AS TIMESTAMP) < p.end_date) END AS product_covers
    FROM fact_sales f
    LEFT JOIN dim_customer c ON f.customer_sk = c.customer_sk
    LEFT JOIN dim_product p ON f.product_sk = p.product_sk
)
SELECT * FROM j
WHERE NOT customer_found OR NOT product_found OR NOT customer_covers OR NOT product_covers
