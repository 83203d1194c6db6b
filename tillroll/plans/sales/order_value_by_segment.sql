-- The size and value of orders per year and market segment.
WITH orders AS (
    SELECT year(order_date)::INTEGER AS year, segment, order_id, count(*) AS lines, sum(sales) AS x
    FROM order_history
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    year, segment, count(*) AS orders, avg(lines) AS avg_lines, avg(x) AS avg_value,
    list(x ORDER BY x)[(count(*) + 1) // 2] AS median_value,
    list(x ORDER BY x)[(9 * count(*) + 9) // 10] AS p90_value,
    max(x) AS max_value
FROM orders
GROUP BY year, segment
