-- Customers by their strategy 365 days before the latest order date, and on that date.
WITH purchases AS (
    SELECT * FROM order_history WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), on_both_days AS (
    SELECT *, (SELECT max(order_date) FROM order_history) - days_back AS as_of
    FROM (SELECT *, unnest([365, 0]) AS days_back FROM purchases)
), strategies AS (
    SELECT
        customer_id, days_back,
        count(*) FILTER (order_date <= as_of) AS n,
        as_of - max(order_date) FILTER (order_date <= as_of) AS recency,
        sum(sales) FILTER (order_date > as_of) AS later_sales,
        CASE
            WHEN n = 0 THEN 'absent'
            WHEN recency < 100 AND n * n > 50 THEN 'loyalty'
            WHEN recency < 200 AND n * n <= 50 THEN 'discount'
            WHEN recency >= 300 THEN 'reactivate'
            ELSE 'none'
        END AS strategy
    FROM on_both_days
    GROUP BY customer_id, days_back, as_of
)
SELECT
    earlier.strategy AS strategy_before, later.strategy AS strategy_now, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.strategy) AS share,
    coalesce(sum(earlier.later_sales), 0) AS sales_since
FROM (FROM strategies WHERE days_back = 365) AS earlier
JOIN (FROM strategies WHERE days_back = 0) AS later USING (customer_id)
GROUP BY earlier.strategy, later.strategy
