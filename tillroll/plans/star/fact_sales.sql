-- The keys and the amount of every line.
SELECT order_id, customer_id, product_id, postal_code, order_date, sales
FROM order_history
