-- Each region's sales on every day, with moving averages over whole windows only.
WITH sold AS (
    SELECT region, order_date, count(*) AS lines, sum(sales) AS sales
    FROM order_history
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT region, unnest((
        SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM sold
    ))::DATE AS order_date
    FROM (SELECT DISTINCT region FROM sold)
), days AS (
    SELECT c.region, c.order_date, coalesce(lines, 0) AS lines, coalesce(sales, 0) AS total_sales
    FROM calendar c
    LEFT JOIN sold s ON c.region IS NOT DISTINCT FROM s.region AND c.order_date = s.order_date
)
SELECT
    *,
    if(count(*) OVER one_week = 7, avg(total_sales) OVER one_week, NULL) AS avg_7,
    if(count(*) OVER four_weeks = 28, avg(total_sales) OVER four_weeks, NULL) AS avg_28
FROM days
WINDOW
    one_week AS (PARTITION BY region ORDER BY order_date ROWS 6 PRECEDING),
    four_weeks AS (PARTITION BY region ORDER BY order_date ROWS 27 PRECEDING)
