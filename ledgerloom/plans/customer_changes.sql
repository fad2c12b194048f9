-- Adjacent customer versions and which attributes changed.
WITH v AS (
    SELECT customer_id, start_date, first_name, city, email,
           ROW_NUMBER() OVER w AS seq,
           LAG(first_name) OVER w AS p_name, LAG(city) OVER w AS p_city, LAG(email) OVER w AS p_email
    FROM dim_customer
    WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, end_date NULLS LAST, customer_sk)
)
SELECT customer_id, CAST(seq AS INTEGER) AS seq, CAST(start_date AS DATE) AS changed_on,
       first_name IS DISTINCT FROM p_name AS name_changed,
       city IS DISTINCT FROM p_city AS city_changed,
       email IS DISTINCT FROM p_email AS email_changed
FROM v WHERE seq > 1
