-- The quartiles and fences of the unique rows, and how many rows lie on each side.
WITH unique_rows AS (
    SELECT DISTINCT * FROM raw_orders
), fences AS (
    SELECT
        quantile_disc(sales, 0.25) AS q1, quantile_disc(sales, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM unique_rows
    WHERE NOT isnan(sales)
), sides AS (
    SELECT
        count(*) FILTER (sales < (SELECT lower_fence FROM fences)) AS low_outliers,
        count(*) FILTER (sales > (SELECT upper_fence FROM fences) AND NOT isnan(sales))
            AS high_outliers,
        count(*) FILTER (
            sales BETWEEN (SELECT lower_fence FROM fences) AND (SELECT upper_fence FROM fences)
        ) AS kept,
        count(*) FILTER (sales IS NULL OR isnan(sales)) AS no_amount
    FROM unique_rows
)
SELECT * FROM fences POSITIONAL JOIN sides
