-- Customer ids that are equal but for case and outer spaces, with the most used of them.
SELECT
    customer_id, count(*) AS lines, sum(sales) AS total_sales,
    first_value(customer_id) OVER (customer ORDER BY count(*) DESC, customer_id) AS main_id,
    count(*) OVER customer AS spellings
FROM order_history
WHERE customer_id IS NOT NULL
GROUP BY customer_id
WINDOW customer AS (PARTITION BY lower(trim(customer_id, ' ')))
QUALIFY spellings > 1
