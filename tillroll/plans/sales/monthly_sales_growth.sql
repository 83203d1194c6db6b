-- Each category's sales in every month, against the month and the year before.
WITH sold AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month, sum(sales) AS sales
    FROM order_history
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT category, unnest((
        SELECT generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH) FROM sold
    ))::DATE AS order_month
    FROM (SELECT DISTINCT category FROM sold)
), months AS (
    SELECT c.category, c.order_month, coalesce(sales, 0) AS total_sales
    FROM calendar c
    LEFT JOIN sold s ON c.category IS NOT DISTINCT FROM s.category AND c.order_month = s.order_month
), compared AS (
    SELECT
        *,
        sum(total_sales) OVER (PARTITION BY category, year(order_month) ORDER BY order_month)
            AS year_to_date,
        lag(total_sales, 1) OVER in_time AS prior_month,
        lag(total_sales, 12) OVER in_time AS prior_year
    FROM months
    WINDOW in_time AS (PARTITION BY category ORDER BY order_month)
)
SELECT
    category, order_month, total_sales, year_to_date,
    if(round(prior_month, 2) = 0, NULL, total_sales / prior_month) AS ratio_prior_month,
    if(round(prior_year, 2) = 0, NULL, total_sales / prior_year) AS ratio_prior_year
FROM compared
