-- Keys whose version history breaks the type 2 invariants, per dimension.
WITH v AS (
    SELECT 'customer' AS dimension, customer_id AS natural_key, customer_sk AS sk, start_date, end_date, is_current FROM dim_customer
    UNION ALL
    SELECT 'product', product_id, product_sk, start_date, end_date, is_current FROM dim_product
), o AS (
    SELECT *, LEAD(start_date) OVER (PARTITION BY dimension, natural_key ORDER BY start_date, end_date NULLS LAST, sk) AS next_start
    FROM v
), a AS (
    SELECT dimension, natural_key,
           CAST(COUNT(*) FILTER (WHERE is_current) AS BIGINT) AS current_rows,
           CAST(COUNT(*) FILTER (WHERE end_date IS NULL) AS BIGINT) AS open_rows,
           CAST(COUNT(*) FILTER (WHERE next_start IS NOT NULL AND (end_date IS NULL OR end_date > next_start)) AS BIGINT) AS "overlaps",
           CAST(COUNT(*) FILTER (WHERE next_start IS NOT NULL AND end_date < next_start) AS BIGINT) AS gaps,
           CAST(COUNT(*) FILTER (WHERE end_date < start_date) AS BIGINT) AS inverted,
           CAST(COUNT(*) FILTER (WHERE end_date = start_date) AS BIGINT) AS "empty"
    FROM o GROUP BY dimension, natural_key
)
SELECT * FROM a
WHERE current_rows <> 1 OR open_rows <> 1 OR "overlaps" > 0 OR gaps > 0 OR inverted > 0 OR "empty" > 0
