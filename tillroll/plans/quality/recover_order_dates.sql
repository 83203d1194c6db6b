-- Each unique undated row, with the date of its order's other lines or else of its own text.
WITH lines AS (
    SELECT
        row_id, order_id, order_date AS date_text, sales,
        CASE
            WHEN regexp_full_match(date_text, ' *\d{1,2}/\d{1,2}/\d{4}( [0-9:]*)? *')
                THEN try_strptime(regexp_extract(date_text, '[0-9/]+'), '%d/%m/%Y')
            WHEN regexp_full_match(date_text, ' *\d{4}-\d{2}-\d{2}([ T][0-9:]*)? *')
                THEN try_strptime(regexp_extract(date_text, '[0-9-]+'), '%Y-%m-%d')
        END::DATE AS spelled,
        CASE WHEN year(spelled) > 0 THEN spelled END AS loose,
        CASE WHEN regexp_full_match(date_text, '\d{2}/\d{2}/\d{4}') THEN loose END AS readable
    FROM (SELECT DISTINCT * FROM raw_orders)
),
orders AS (
    SELECT order_id, min(readable) AS agreed
    FROM lines
    GROUP BY order_id
    HAVING count(DISTINCT readable) = 1
)
SELECT
    row_id, order_id, date_text, sales,
    coalesce(agreed, loose) AS order_date,
    CASE WHEN agreed IS NOT NULL THEN 'order' WHEN loose IS NOT NULL THEN 'text' END AS source
FROM lines
LEFT JOIN orders USING (order_id)
WHERE readable IS NULL
