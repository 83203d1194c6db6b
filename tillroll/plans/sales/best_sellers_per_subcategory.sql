-- The 20 best-selling products of each year and sub-category, with their share of it.
WITH products AS (
    SELECT
        year(order_date)::INTEGER AS year, sub_category, product_id, count(*) AS lines,
        sum(sales) AS total_sales
    FROM order_history
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT
        *,
        row_number() OVER (peers ORDER BY round(total_sales, 2) DESC, product_id) AS place,
        sum(total_sales) OVER peers AS group_sales
    FROM products
    WINDOW peers AS (PARTITION BY year, sub_category)
)
SELECT
    year, sub_category, place::INTEGER AS position, product_id, lines, total_sales,
    if(round(group_sales, 2) = 0, NULL, total_sales / group_sales) AS share
FROM ranked
WHERE place <= 20
