-- The gaps between each customer's successive purchase days.
WITH purchases AS (
    SELECT * FROM order_history WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), gaps AS (
    SELECT
        *,
        (order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))::INTEGER
            AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM purchases)
)
SELECT
    customer_id, count(*) AS purchase_days, avg(gap) AS avg_gap,
    list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap, max(gap) AS max_gap,
    count(*) FILTER (gap >= 300) AS comebacks,
    ((SELECT max(order_date) FROM order_history) - max(order_date))::INTEGER AS recency
FROM gaps
GROUP BY customer_id
