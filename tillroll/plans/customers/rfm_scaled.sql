-- The z-scores of the dated customers' paired measures.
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
    customer_id,
    coalesce((recency - avg(recency) OVER ()) / nullif(stddev(recency) OVER (), 0), 0)
        AS recency_z,
    coalesce((frequency - avg(frequency) OVER ()) / nullif(stddev(frequency) OVER (), 0), 0)
        AS frequency_z,
    coalesce((monetary - avg(monetary) OVER ()) / nullif(stddev(monetary) OVER (), 0), 0)
        AS monetary_z
FROM rfm
WHERE recency IS NOT NULL
