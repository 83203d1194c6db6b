-- The type and the filled and missing values of each fact column.
WITH filled (column_name, position, data_type, non_null, lines) AS (
    SELECT 'order_id', 1, 'string', count(order_id), count(*) FROM order_history
    UNION ALL SELECT 'customer_id', 2, 'string', count(customer_id), count(*) FROM order_history
    UNION ALL SELECT 'product_id', 3, 'string', count(product_id), count(*) FROM order_history
    UNION ALL SELECT 'postal_code', 4, 'int', count(postal_code), count(*) FROM order_history
    UNION ALL SELECT 'order_date', 5, 'date', count(order_date), count(*) FROM order_history
    UNION ALL
    SELECT 'sales', 6, 'double', count(*) FILTER (NOT isnan(sales)), count(*) FROM order_history
)
SELECT
    * EXCLUDE (lines), lines - non_null AS missing,
    100 * (lines - non_null) / nullif(lines, 0) AS missing_percent
FROM filled
