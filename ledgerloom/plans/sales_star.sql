-- Each fact with the attributes of the versions it is bound to.
SELECT f.sale_id, f.transaction_id, f.sale_date, f.quantity, f.amount,
       c.customer_id, c.first_name, c.city, c.email,
       p.product_id, p.name, p.price, p.category
FROM fact_sales f
JOIN dim_customer c ON f.customer_sk = c.customer_sk
JOIN dim_product p ON f.product_sk = p.product_sk
