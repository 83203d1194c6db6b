-- Per customer with a strategy, the best seller of their favourite sub-category that they lack.
WITH measures AS (
    SELECT
        customer_id,
        (SELECT max(order_date) FROM order_history) - max(order_date) AS recency,
        count(*) * count(*) AS frequency
    FROM order_history
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
customers AS (
    SELECT
        customer_id,
        CASE
            WHEN recency < 100 AND frequency > 50 THEN 'loyalty'
            WHEN recency < 200 AND frequency <= 50 THEN 'discount'
            WHEN recency >= 300 THEN 'reactivate'
        END AS strategy
    FROM measures
),
sold AS (
    SELECT * FROM order_history WHERE sub_category IS NOT NULL AND product_id IS NOT NULL
),
ranked AS (
    SELECT
        sub_category, product_id,
        row_number() OVER (
            PARTITION BY sub_category ORDER BY round(sum(sales), 2) DESC, product_id
        ) AS position
    FROM sold
    GROUP BY sub_category, product_id
),
favourites AS (
    SELECT customer_id, sub_category
    FROM sold
    GROUP BY customer_id, sub_category
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY round(sum(sales), 2) DESC, sub_category
    ) = 1
),
offers AS (
    SELECT customer_id, arg_min(product_id, position) AS product_id, min(position) AS position
    FROM favourites
    JOIN ranked USING (sub_category)
    ANTI JOIN sold USING (customer_id, sub_category, product_id)
    GROUP BY customer_id
)
SELECT customer_id, strategy, sub_category, product_id, position
FROM customers
LEFT JOIN favourites USING (customer_id)
LEFT JOIN offers USING (customer_id)
WHERE strategy IS NOT NULL
