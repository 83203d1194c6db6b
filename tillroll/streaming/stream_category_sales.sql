-- The feed's distinct lines joined to the product dimension; unmatched ones share a row.
WITH product_dim AS (
    SELECT DISTINCT product_id, product_name, category, sub_category FROM order_history
)
SELECT
    product_dim.product_id IS NOT NULL AS known, category, product_name, count(*) AS lines,
    coalesce(sum(sales) FILTER (NOT isnan(sales)), 0) AS total_sales
FROM (SELECT DISTINCT row_id, product_id, sales FROM order_feed) AS feed
LEFT JOIN product_dim ON feed.product_id = product_dim.product_id
GROUP BY ALL
