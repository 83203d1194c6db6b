-- Sales per category, product_name, from the plain join of every line to its dimension rows.
WITH product_dim AS (
    SELECT DISTINCT product_id, product_name, category, sub_category FROM order_history
)
SELECT category, product_name, sum(sales) AS total_sales
FROM (SELECT product_id, sales FROM order_history)
JOIN product_dim USING (product_id)
GROUP BY ALL
