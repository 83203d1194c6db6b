-- Outlier removal repeated on a sorted list of the amounts until nothing goes.
WITH RECURSIVE passes AS (
    SELECT
        0 AS round_no, 0::BIGINT AS lines_in, 0::DOUBLE AS q1, 0::DOUBLE AS q3,
        0::DOUBLE AS lower_fence, 0::DOUBLE AS upper_fence, list(sales ORDER BY sales) AS kept
    FROM (SELECT DISTINCT * FROM raw_orders)
    WHERE NOT isnan(sales)
    UNION ALL
    SELECT number, n, a, b, low, high, [x FOR x IN amounts IF x BETWEEN low AND high]
    FROM (
        SELECT
            round_no + 1 AS number, kept AS amounts, len(kept) AS n,
            kept[(n + 3) // 4] AS a, kept[(3 * n + 3) // 4] AS b,
            a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS high
        FROM passes
        WHERE len(kept) <> lines_in
    )
)
SELECT * EXCLUDE (kept), lines_in - len(kept) AS removed, list_sum(kept) AS kept_sales
FROM passes
WHERE round_no > 0
