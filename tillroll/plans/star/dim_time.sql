-- The distinct order dates with their calendar parts.
SELECT DISTINCT
    order_date, year(order_date)::INTEGER AS year, quarter(order_date) AS quarter,
    month(order_date)::INTEGER AS month, weekofyear(order_date)::INTEGER AS week,
    day(order_date)::INTEGER AS day
FROM order_history
