-- What each order month holds; undated lines form a month of their own.
SELECT
    year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, count(*) AS lines,
    count(DISTINCT order_id) AS orders, min(order_date) AS first_date, max(order_date) AS last_date,
    sum(sales) AS total_sales
FROM order_history
GROUP BY ALL
