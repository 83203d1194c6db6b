-- The product pairs of two or more orders, by brute force.
WITH contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
    FROM order_history
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id
), pairs AS (
    SELECT
        a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
        a.orders AS orders_a, b.orders AS orders_b
    FROM contents a
    JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT
    *, orders_both * (SELECT count(DISTINCT order_id) FROM contents) / (orders_a * orders_b) AS lift
FROM pairs
WHERE orders_both >= 2
