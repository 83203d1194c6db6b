-- What each cleaning step removes or changes, per order month.
WITH unique_rows AS (
    SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL
), fences AS (
    SELECT
        quantile_disc(sales, 0.25) AS q1, quantile_disc(sales, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM unique_rows
    WHERE NOT isnan(sales)
), marked AS (
    SELECT
        copies, postal_code, sales,
        CASE WHEN order_date SIMILAR TO '\d\d/\d\d/\d{4}' AND order_date NOT LIKE '%0000'
            THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS ordered,
        sales IS NULL OR isnan(sales) AS unknown,
        sales BETWEEN (SELECT lower_fence FROM fences) AND (SELECT upper_fence FROM fences)
            AS inside
    FROM unique_rows
)
SELECT
    date_trunc('month', ordered)::DATE AS order_month,
    sum(copies)::BIGINT AS raw_lines,
    sum(copies - 1)::BIGINT AS duplicates,
    count(*) FILTER (postal_code IS NULL) AS no_postal_code,
    count(*) FILTER (unknown) AS no_amount,
    count(*) FILTER (NOT unknown AND NOT inside) AS outliers,
    count(*) FILTER (inside) AS kept,
    coalesce(sum(sales) FILTER (NOT unknown AND NOT inside), 0) AS outlier_sales,
    coalesce(sum(sales) FILTER (inside), 0) AS kept_sales
FROM marked
GROUP BY ALL
