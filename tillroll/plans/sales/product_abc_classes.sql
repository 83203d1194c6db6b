-- All products ranked by revenue in cents, classed by the share reached before them.
WITH products AS (
    SELECT product_id, round(sum(sales) * 100) AS cents, greatest(cents, 0) AS revenue
    FROM order_history
    WHERE product_id IS NOT NULL
    GROUP BY product_id
), ranked AS (
    SELECT
        *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS reached,
        nullif(sum(revenue) OVER (), 0) AS everything
    FROM products
    WINDOW best_first AS (ORDER BY cents DESC, product_id)
)
SELECT
    product_id, cents / 100 AS total_sales, position, reached / everything AS cumulative_share,
    CASE
        WHEN cents <= 0 THEN 'C'
        WHEN 100 * (reached - revenue) < 80 * everything THEN 'A'
        WHEN 100 * (reached - revenue) < 95 * everything THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
