-- The most recently sold version of each product.
SELECT
    product_id, product_name, category, sub_category, max(order_date) AS last_sold,
    count(*) OVER (PARTITION BY product_id) AS versions
FROM order_history
WHERE product_id IS NOT NULL
GROUP BY product_id, product_name, category, sub_category
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY
        max(order_date) DESC NULLS LAST, count(*) DESC,
        product_name NULLS LAST, category NULLS LAST, sub_category NULLS LAST
) = 1
