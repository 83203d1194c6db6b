-- Rows and keys of each dimension, and how many rows a key has.
WITH cust_dim AS (
    SELECT DISTINCT customer_id, customer_name, segment FROM order_history
), product_dim AS (
    SELECT DISTINCT product_id, product_name, category, sub_category FROM order_history
), loc_dim AS (
    SELECT DISTINCT postal_code, country, region, state, city FROM order_history
), keys (dimension, key, versions) AS (
    SELECT 'customer', customer_id, count(*) FROM cust_dim GROUP BY customer_id
    UNION ALL SELECT 'product', product_id, count(*) FROM product_dim GROUP BY product_id
    UNION ALL SELECT 'location', postal_code::VARCHAR, count(*) FROM loc_dim GROUP BY postal_code
    UNION ALL SELECT DISTINCT 'time', order_date::VARCHAR, 1 FROM order_history
)
SELECT
    dimension,
    coalesce(sum(versions), 0)::BIGINT AS dim_rows,
    coalesce(sum(versions) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
    count(key) AS distinct_keys,
    count(key) FILTER (versions > 1) AS repeated_keys,
    coalesce(max(versions) FILTER (key IS NOT NULL), 0) AS max_versions
FROM (VALUES ('customer'), ('product'), ('location'), ('time')) AS names (dimension)
LEFT JOIN keys USING (dimension)
GROUP BY dimension
