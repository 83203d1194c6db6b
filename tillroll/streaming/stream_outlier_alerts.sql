-- The feed's lines without an amount or outside the raw extract's fences, each once.
WITH unique_rows AS (
    SELECT DISTINCT * FROM raw_orders
), fences AS (
    SELECT
        quantile_disc(sales, 0.25) AS q1, quantile_disc(sales, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM unique_rows
    WHERE NOT isnan(sales)
)
SELECT DISTINCT row_id, order_id, customer_id, sales, CASE
    WHEN sales IS NULL OR isnan(sales) THEN 'no_amount'
    WHEN sales < (SELECT lower_fence FROM fences) THEN 'low'
    WHEN sales > (SELECT upper_fence FROM fences) THEN 'high'
END AS reason
FROM order_feed
WHERE sales IS NULL OR isnan(sales)
    OR sales NOT BETWEEN (SELECT lower_fence FROM fences) AND (SELECT upper_fence FROM fences)
