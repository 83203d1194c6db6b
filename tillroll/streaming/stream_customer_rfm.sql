-- Each customer's plain measures over the feed's distinct lines.
WITH lines AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN order_date SIMILAR TO '\d\d/\d\d/\d{4}' AND order_date NOT LIKE '%0000'
            THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_date
    )
    FROM order_feed
)
SELECT
    customer_id, max(order_date) AS last_order_date,
    ((SELECT max(order_date) FROM lines) - max(order_date))::INTEGER AS recency,
    count(*) AS frequency, coalesce(sum(sales) FILTER (NOT isnan(sales)), 0) AS monetary
FROM lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
