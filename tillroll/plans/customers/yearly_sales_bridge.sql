-- Each year's sales and those of the year before, by how each customer's buying changed.
WITH yearly AS (
    SELECT customer_id, year(order_date) AS year, sum(sales) AS sales
    FROM order_history
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT
        coalesce(now.customer_id, earlier.customer_id) AS customer_id,
        coalesce(now.year, earlier.year + 1) AS year,
        earlier.sales AS sales_before, now.sales AS sales_now
    FROM yearly now
    FULL JOIN yearly earlier
        ON now.customer_id IS NOT DISTINCT FROM earlier.customer_id AND now.year = earlier.year + 1
), judged AS (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'unknown'
        WHEN sales_now IS NULL THEN 'lost'
        WHEN year = min(year) OVER (PARTITION BY customer_id) THEN 'new'
        WHEN sales_before IS NULL THEN 'returned'
        WHEN round(sales_now, 2) > round(sales_before, 2) THEN 'grown'
        WHEN round(sales_now, 2) < round(sales_before, 2) THEN 'shrunk'
        ELSE 'steady'
    END AS movement
    FROM compared
)
SELECT
    year::INTEGER AS year, movement, count(customer_id) AS customers,
    coalesce(sum(sales_before), 0) AS sales_before, coalesce(sum(sales_now), 0) AS sales_now
FROM judged
WHERE year > (SELECT min(year) FROM yearly) AND year <= (SELECT max(year) FROM yearly)
GROUP BY ALL
