-- Every line of the feed once, with both dates read.
SELECT DISTINCT * EXCLUDE (sent_at) REPLACE (
    CASE WHEN order_date SIMILAR TO '\d\d/\d\d/\d{4}' AND order_date NOT LIKE '%0000'
        THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_date,
    CASE WHEN ship_date SIMILAR TO '\d\d/\d\d/\d{4}' AND ship_date NOT LIKE '%0000'
        THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS ship_date
)
FROM order_feed
