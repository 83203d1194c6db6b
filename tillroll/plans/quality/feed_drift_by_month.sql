-- Per month of sending, the feed's amounts against the fences and deciles of the raw extract.
WITH baseline AS (
    SELECT sales, row_number() OVER (ORDER BY sales) AS position, count(*) OVER () AS n
    FROM (SELECT DISTINCT * FROM raw_orders)
    WHERE NOT isnan(sales)
),
learnt AS (
    SELECT
        min(sales) FILTER (4 * position >= n) AS q1,
        min(sales) FILTER (4 * position >= 3 * n) AS q3,
        (
            SELECT list(sales) FROM baseline JOIN range(1, 10) AS tenths(tenth)
                ON position = (tenth * n + 9) // 10
        ) AS deciles
    FROM baseline
),
amounts AS (
    SELECT NULL::DATE AS sent_month, sales FROM baseline
    UNION ALL
    SELECT date_trunc('month', sent_at)::DATE, sales
    FROM (SELECT DISTINCT * FROM order_feed)
    WHERE NOT isnan(sales)
),
counted AS (
    SELECT
        sent_month,
        count(*) AS amounts,
        avg((sales NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))::INT)
            AS outlier_share,
        histogram(len([cut FOR cut IN deciles IF sales > cut])) AS bands
    FROM amounts
    LEFT JOIN learnt ON q1 IS NOT NULL
    GROUP BY sent_month
),
described AS (
    SELECT *, [(coalesce(bands[band], 0) + 0.5) / (amounts + 5) FOR band IN range(10)] AS shares
    FROM counted
),
compared AS (
    SELECT *, (SELECT shares FROM described WHERE sent_month IS NULL) AS earlier FROM described
)
SELECT
    sent_month,
    amounts,
    outlier_share,
    (SELECT outlier_share FROM described WHERE sent_month IS NULL) AS baseline_outlier_share,
    list_sum(
        [(shares[n] - earlier[n]) * ln(shares[n] / earlier[n]) FOR n IN range(1, 11)]
    ) AS stability_index
FROM compared
WHERE sent_month IS NOT NULL
