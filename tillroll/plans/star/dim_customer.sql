-- The distinct combinations of the customer columns.
SELECT DISTINCT customer_id, customer_name, segment
FROM order_history
