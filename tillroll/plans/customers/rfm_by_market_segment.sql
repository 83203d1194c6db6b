-- Mean paired measures of the customers seen in each market segment.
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
SELECT
    segment, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
    avg(monetary) AS avg_monetary, count(*) AS customer_count
FROM rfm
JOIN (SELECT DISTINCT customer_id, segment FROM order_history) USING (customer_id)
GROUP BY segment
