-- Deliveries, distinct lines and faulty lines per day of sending.
WITH deliveries AS (
    SELECT * REPLACE (
        CASE WHEN order_date SIMILAR TO '\d\d/\d\d/\d{4}' AND order_date NOT LIKE '%0000'
            THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_date,
        CASE WHEN ship_date SIMILAR TO '\d\d/\d\d/\d{4}' AND ship_date NOT LIKE '%0000'
            THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS ship_date
    )
    FROM order_feed
)
SELECT
    sent_at::DATE AS sent_date, count(*) AS deliveries, count(DISTINCT row_id) AS lines,
    count(*) - count(DISTINCT row_id) AS duplicates,
    count(DISTINCT row_id) FILTER (customer_id IS NULL) AS no_customer,
    count(DISTINCT row_id) FILTER (postal_code IS NULL) AS no_postal_code,
    count(DISTINCT row_id) FILTER (sales IS NULL OR isnan(sales)) AS no_amount,
    count(DISTINCT row_id) FILTER (order_date IS NULL OR ship_date IS NULL) AS bad_dates
FROM deliveries
GROUP BY ALL
