-- The days from order to shipment per region and order month.
WITH delays AS (
    SELECT
        region, date_trunc('month', order_date)::DATE AS order_month,
        CASE WHEN ship_date SIMILAR TO '\d\d/\d\d/\d{4}' AND ship_date NOT LIKE '%0000'
            THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END - order_date AS delay,
        if(delay >= 0, delay, NULL)::INTEGER AS days
    FROM order_history
    WHERE order_date IS NOT NULL
)
SELECT
    region, order_month, count(days) AS shipped, count(*) FILTER (delay < 0) AS shipped_early,
    count(*) - count(delay) AS no_ship_date, avg(days) AS avg_days,
    list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_days,
    list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10] AS p90_days,
    max(days) AS max_days
FROM delays
GROUP BY region, order_month
