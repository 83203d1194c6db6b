-- Each first-purchase month's customers, and their activity in every month since.
WITH purchases AS (
    SELECT * FROM order_history WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), aged AS (
    SELECT
        customer_id, sales,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, order_date) AS months_since
    FROM purchases
), calendar AS (
    SELECT *, unnest(generate_series(
        0, date_diff('month', cohort_month, (SELECT max(order_date) FROM order_history))
    )) AS months_since
    FROM (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM aged GROUP BY ALL)
)
SELECT
    cohort_month, months_since::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention,
    coalesce(sum(sales), 0) AS total_sales
FROM calendar
LEFT JOIN aged USING (cohort_month, months_since)
GROUP BY cohort_month, calendar.months_since, cohort_size
