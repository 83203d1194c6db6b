-- The unique rows with the median code in place of a missing one.
WITH unique_rows AS (
    SELECT DISTINCT * FROM raw_orders
), with_median AS (
    SELECT *, (SELECT quantile_disc(postal_code, 0.5) FROM unique_rows) AS median_code
    FROM unique_rows
)
SELECT
    * EXCLUDE (median_code) REPLACE (coalesce(postal_code, median_code) AS postal_code),
    with_median.postal_code IS NULL AND median_code IS NOT NULL AS was_filled
FROM with_median
