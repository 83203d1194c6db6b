-- Each product id with the smallest id that it reaches through shared names.
WITH RECURSIVE namings AS (
    SELECT product_id, product_name, sum(sales) AS sales
    FROM order_history
    WHERE product_id IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT a.product_id AS here, b.product_id AS there
    FROM namings a JOIN namings b USING (product_name)
), reach (product_id, reached) AS (
    SELECT product_id, product_id FROM namings
    UNION
    SELECT product_id, there FROM reach JOIN links ON here = reached
)
SELECT
    product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    sum(sales) OVER (PARTITION BY group_id) AS group_sales
FROM (SELECT product_id, min(reached) AS group_id FROM reach GROUP BY product_id)
JOIN (SELECT product_id, sum(sales) AS sales FROM namings GROUP BY product_id) USING (product_id)
