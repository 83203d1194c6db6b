-- For each unique row without a code: its city's most frequent code, or else the median.
WITH unique_rows AS (
    SELECT DISTINCT * FROM raw_orders
), usual AS (
    SELECT country, state, city, postal_code AS city_code
    FROM unique_rows
    WHERE postal_code IS NOT NULL
    GROUP BY country, state, city, postal_code
    QUALIFY row_number() OVER (
        PARTITION BY country, state, city ORDER BY count(*) DESC, postal_code
    ) = 1
), lacking AS (
    SELECT *, (SELECT quantile_disc(postal_code, 0.5) FROM unique_rows) AS median_code
    FROM unique_rows
    WHERE postal_code IS NULL
)
SELECT
    row_id, country, state, city, coalesce(city_code, median_code) AS postal_code,
    CASE WHEN city_code IS NOT NULL THEN 'city' WHEN median_code IS NOT NULL THEN 'median' END
        AS source
FROM lacking
LEFT JOIN usual USING (country, state, city)
