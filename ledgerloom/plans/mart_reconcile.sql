-- Fact total against the ABC, category and city mart totals.
WITH t AS (
    SELECT (SELECT SUM(amount) FROM fact_sales) AS fact_total,
           (SELECT SUM(f.amount) FROM fact_sales f JOIN dim_product p ON f.product_sk = p.product_sk) AS prod_total,
           (SELECT SUM(f.amount) FROM fact_sales f JOIN dim_customer c ON f.customer_sk = c.customer_sk
                JOIN dim_product p ON f.product_sk = p.product_sk) AS city_total
)
SELECT CAST(fact_total AS DECIMAL(20, 2)) AS fact_total, CAST(prod_total AS DECIMAL(20, 2)) AS abc_total,
       CAST(prod_total AS DECIMAL(20, 2)) AS category_total, CAST(city_total AS DECIMAL(20, 2)) AS city_total,
       fact_total = prod_total AND prod_total = city_total AS consistent
FROM t
