-- Each customer's paired measures and the first marketing rule that they meet.
WITH rfm AS (
    SELECT
        customer_id,
        ((SELECT max(order_date) FROM order_history) - max(order_date))::INTEGER AS recency,
        count(*) * count(*) AS frequency,
        count(*) * sum(sales) AS monetary
    FROM order_history
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *, CASE
    WHEN recency < 100 AND frequency > 50 THEN 'loyalty'
    WHEN recency < 200 AND frequency <= 50 THEN 'discount'
    WHEN recency >= 300 THEN 'reactivate'
END AS strategy
FROM rfm
