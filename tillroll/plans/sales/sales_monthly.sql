-- Sales per year, month, from the plain join of every line to its dimension rows.
WITH time_dim AS (
    SELECT DISTINCT
        order_date, year(order_date)::INTEGER AS year, quarter(order_date) AS quarter,
        month(order_date)::INTEGER AS month, weekofyear(order_date)::INTEGER AS week,
        day(order_date)::INTEGER AS day
    FROM order_history
)
SELECT year, month, sum(sales) AS total_sales
FROM (SELECT order_date, sales FROM order_history)
JOIN time_dim USING (order_date)
GROUP BY ALL
