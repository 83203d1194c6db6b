-- Orders whose unique lines disagree, or ship before they were ordered.
WITH dated AS (
    SELECT
        order_id, customer_id, postal_code,
        CASE WHEN order_date SIMILAR TO '\d\d/\d\d/\d{4}' AND order_date NOT LIKE '%0000'
            THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS ordered,
        CASE WHEN ship_date SIMILAR TO '\d\d/\d\d/\d{4}' AND ship_date NOT LIKE '%0000'
            THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS shipped
    FROM (SELECT DISTINCT * FROM raw_orders)
)
SELECT
    order_id, count(*) AS lines, count(DISTINCT customer_id) AS customers,
    count(DISTINCT ordered) AS order_dates, count(DISTINCT postal_code) AS postal_codes,
    count(*) FILTER (shipped < ordered) AS shipped_early
FROM dated
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING customers > 1 OR order_dates > 1 OR postal_codes > 1 OR shipped_early > 0
