-- Least squares per series, by regressing within each month of the year, carried one year on.
WITH sold AS (
    SELECT
        {'region': region, 'sub_category': sub_category} AS series,
        date_trunc('month', order_date)::DATE AS order_month, sales
    FROM order_history
    WHERE order_date IS NOT NULL
), zeros AS (
    SELECT series, unnest((
        SELECT generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH) FROM sold
    ))::DATE AS order_month, 0 AS sales
    FROM (SELECT DISTINCT series FROM sold)
), observed AS (
    SELECT series, order_month, 12 * year(order_month) + month(order_month) AS t, sum(sales) AS y
    FROM (FROM sold UNION ALL FROM zeros)
    GROUP BY ALL
), seasonal AS (
    SELECT *, avg(t) OVER season AS mean_t, avg(y) OVER season AS mean_y
    FROM observed
    WINDOW season AS (PARTITION BY series, month(order_month))
)
SELECT
    series.region, series.sub_category, (order_month + INTERVAL 1 YEAR)::DATE AS forecast_month,
    mean_y + (t + 12 - mean_t) * regr_slope(y - mean_y, t - mean_t) OVER whole AS forecast_sales
FROM seasonal
WINDOW whole AS (PARTITION BY series)
QUALIFY count(*) OVER whole >= 24 AND t > max(t) OVER whole - 12
