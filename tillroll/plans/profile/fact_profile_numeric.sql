-- Statistics of the fact table's two numeric columns, with interpolated quartiles.
WITH numbers AS (
    SELECT 'postal_code' AS column_name, postal_code::DOUBLE AS x FROM order_history
    UNION ALL
    SELECT 'sales', sales FROM order_history WHERE NOT isnan(sales)
)
SELECT
    column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (VALUES ('postal_code'), ('sales')) AS names (column_name)
LEFT JOIN numbers USING (column_name)
GROUP BY column_name
