-- Each customer's plain measures over their lines up to each quarter end.
WITH purchases AS (
    SELECT * FROM order_history WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), quarters AS (
    SELECT last_day(unnest(starts) + INTERVAL 2 MONTH) AS as_of
    FROM (
        SELECT generate_series(
            date_trunc('quarter', min(order_date)), max(order_date), INTERVAL 3 MONTH
        ) AS starts
        FROM order_history
    )
)
SELECT
    customer_id, as_of, (as_of - max(order_date))::INTEGER AS recency, count(*) AS frequency,
    sum(sales) AS monetary
FROM purchases
JOIN quarters ON order_date <= as_of
GROUP BY customer_id, as_of
