-- The forecast fitted without the last twelve months, and compared with them.
WITH sold AS (
    SELECT
        {'region': region, 'sub_category': sub_category} AS series,
        12 * year(order_date) + month(order_date) AS t, sales
    FROM order_history
    WHERE order_date IS NOT NULL
), zeros AS (
    SELECT series, unnest((SELECT generate_series(min(t), max(t)) FROM sold)) AS t, 0 AS sales
    FROM (SELECT DISTINCT series FROM sold)
), observed AS (
    SELECT series, t, sum(sales) AS y, lead(y, 12) OVER (PARTITION BY series ORDER BY t) AS actual
    FROM (FROM sold UNION ALL FROM zeros)
    GROUP BY series, t
    QUALIFY actual IS NOT NULL
), seasonal AS (
    SELECT *, avg(t) OVER season AS mean_t, avg(y) OVER season AS mean_y
    FROM observed
    WINDOW season AS (PARTITION BY series, t % 12)
), forecasts AS (
    SELECT *, mean_y + (t + 12 - mean_t) * regr_slope(y - mean_y, t - mean_t) OVER whole AS forecast
    FROM seasonal
    WINDOW whole AS (PARTITION BY series)
    QUALIFY count(*) OVER whole >= 24 AND t > max(t) OVER whole - 12
)
SELECT
    series.region, series.sub_category, avg(actual) AS mean_sales,
    avg(abs(forecast - actual)) AS forecast_error, avg(abs(y - actual)) AS year_before_error
FROM forecasts
GROUP BY series
