-- Nulls per column with both dates read, and after the fill with the ship date still text.
WITH unique_rows AS (
    SELECT DISTINCT * FROM raw_orders
), dated AS (
    SELECT * REPLACE (
        CASE WHEN order_date SIMILAR TO '\d\d/\d\d/\d{4}' AND order_date NOT LIKE '%0000'
            THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_date
    )
    FROM unique_rows
), before_fill AS (
    SELECT * REPLACE (
        CASE WHEN ship_date SIMILAR TO '\d\d/\d\d/\d{4}' AND ship_date NOT LIKE '%0000'
            THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS ship_date
    )
    FROM dated
), after_fill AS (
    SELECT * REPLACE (
        coalesce(postal_code, quantile_disc(postal_code, 0.5) OVER ()) AS postal_code
    )
    FROM dated
)
SELECT *
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM before_fill)
    ON COLUMNS(*) INTO NAME column_name VALUE nulls_before
)
JOIN (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM after_fill)
    ON COLUMNS(*) INTO NAME column_name VALUE nulls_after
) USING (column_name)
