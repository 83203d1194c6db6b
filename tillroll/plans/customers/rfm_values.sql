-- Each customer's measures over all ordered pairs of their lines.
SELECT
    customer_id,
    ((SELECT max(order_date) FROM order_history) - max(order_date))::INTEGER AS recency,
    count(*) * count(*) AS frequency,
    count(*) * sum(sales) AS monetary
FROM order_history
WHERE customer_id IS NOT NULL
GROUP BY customer_id
