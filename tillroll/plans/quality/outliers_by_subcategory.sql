-- The unique rows outside their own sub-category's fences.
WITH unique_rows AS (
    SELECT DISTINCT * FROM raw_orders
), with_quartiles AS (
    SELECT
        *,
        quantile_disc(sales, 0.25) OVER (PARTITION BY sub_category) AS q1,
        quantile_disc(sales, 0.75) OVER (PARTITION BY sub_category) AS q3
    FROM unique_rows
    WHERE NOT isnan(sales)
)
SELECT
    row_id, product_id, sub_category, sales,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    if(sales < lower_fence, 'low', 'high') AS side
FROM with_quartiles
WHERE sales < lower_fence OR sales > upper_fence
