-- The feed's lines that the history lacks, cleaned by the raw extract's thresholds.
WITH unique_rows AS (
    SELECT DISTINCT * FROM raw_orders
), fences AS (
    SELECT
        quantile_disc(sales, 0.25) AS q1, quantile_disc(sales, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM unique_rows
    WHERE NOT isnan(sales)
)
SELECT DISTINCT * EXCLUDE (sent_at) REPLACE (
    CASE WHEN order_date SIMILAR TO '\d\d/\d\d/\d{4}' AND order_date NOT LIKE '%0000'
        THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_date,
    coalesce(postal_code, (SELECT quantile_disc(postal_code, 0.5) FROM unique_rows)) AS postal_code
)
FROM order_feed
ANTI JOIN order_history USING (row_id)
WHERE sales BETWEEN (SELECT lower_fence FROM fences) AND (SELECT upper_fence FROM fences)
