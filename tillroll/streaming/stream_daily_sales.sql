-- The feed's distinct lines summed per order date and region.
WITH lines AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN order_date SIMILAR TO '\d\d/\d\d/\d{4}' AND order_date NOT LIKE '%0000'
            THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_date
    )
    FROM order_feed
)
SELECT
    order_date, region, count(*) AS lines,
    coalesce(sum(sales) FILTER (NOT isnan(sales)), 0) AS total_sales,
    count(*) FILTER (sent_at::DATE > order_date) AS late_lines
FROM lines
WHERE order_date IS NOT NULL
GROUP BY order_date, region
