-- Both dates of every row, and whether each was readable, missing or unreadable.
WITH dated AS (
    SELECT
        row_id, order_date AS order_text, ship_date AS ship_text,
        CASE WHEN order_date SIMILAR TO '\d\d/\d\d/\d{4}' AND order_date NOT LIKE '%0000'
            THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS ordered,
        CASE WHEN ship_date SIMILAR TO '\d\d/\d\d/\d{4}' AND ship_date NOT LIKE '%0000'
            THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS shipped
    FROM raw_orders
)
SELECT
    row_id, ordered AS order_date, shipped AS ship_date,
    CASE WHEN order_text IS NULL THEN 'missing' WHEN ordered IS NULL THEN 'unreadable' ELSE 'ok' END
        AS order_date_status,
    CASE WHEN ship_text IS NULL THEN 'missing' WHEN shipped IS NULL THEN 'unreadable' ELSE 'ok' END
        AS ship_date_status
FROM dated
