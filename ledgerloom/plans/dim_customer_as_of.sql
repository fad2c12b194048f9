-- Customer versions valid at midnight of 2025-07-01.
SELECT customer_id, customer_sk, first_name, city, email, start_date, end_date FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date DESC, customer_sk DESC) AS rn
    FROM dim_customer
    WHERE start_date <= TIMESTAMP '2025-07-01 00:00:00'
      AND (end_date IS NULL OR end_date > TIMESTAMP '2025-07-01 00:00:00')
      AND (end_date IS NULL OR start_date <> end_date)
) WHERE rn = 1
