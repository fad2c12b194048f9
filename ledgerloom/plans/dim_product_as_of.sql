-- Product versions valid at midnight of 2025-07-01.
SELECT product_id, product_sk, name, price, category, start_date, end_date FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY start_date DESC, product_sk DESC) AS rn
    FROM dim_product
    WHERE start_date <= TIMESTAMP '2025-07-01 00:00:00'
      AND (end_date IS NULL OR end_date > TIMESTAMP '2025-07-01 00:00:00')
      AND (end_date IS NULL OR start_date <> end_date)
) WHERE rn = 1
