-- Each customer's measures with every line counted once, and their orders.
SELECT
    customer_id,
    ((SELECT max(order_date) FROM order_history) - max(order_date))::INTEGER AS recency,
    count(*) AS frequency, sum(sales) AS monetary, count(DISTINCT order_id) AS orders
FROM order_history
WHERE customer_id IS NOT NULL
GROUP BY customer_id
