-- Revenue and units per category of the bound product version and sale day.
SELECT p.category, f.sale_date,
       CAST(SUM(f.amount) AS DECIMAL(20, 2)) AS total_revenue,
       CAST(SUM(f.quantity) AS BIGINT) AS total_quantity,
       DATE '2026-01-31' AS load_date
FROM fact_sales f JOIN dim_product p ON f.product_sk = p.product_sk
GROUP BY p.category, f.sale_date
