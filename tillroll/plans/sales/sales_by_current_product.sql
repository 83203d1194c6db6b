-- Every line once, under the most recently sold version of its product.
WITH products AS (
    SELECT product_id, product_name, category
    FROM order_history
    GROUP BY product_id, product_name, category, sub_category
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY
            max(order_date) DESC NULLS LAST, count(*) DESC,
            product_name NULLS LAST, category NULLS LAST, sub_category NULLS LAST
    ) = 1
)
SELECT category, product_name, count(*) AS lines, sum(sales) AS total_sales
FROM (SELECT product_id, sales FROM order_history)
LEFT JOIN products USING (product_id)
GROUP BY ALL
