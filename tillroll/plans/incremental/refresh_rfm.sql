-- Paired measures computed in full over the history and the feed's new lines.
WITH lines AS (
    SELECT customer_id, sales, false AS is_new, order_date FROM order_history
    UNION ALL
    SELECT
        customer_id, sales, true,
        CASE WHEN order_date SIMILAR TO '\d\d/\d\d/\d{4}' AND order_date NOT LIKE '%0000'
            THEN try_strptime(order_date, '%d/%m/%Y')::DATE END
    FROM (SELECT DISTINCT * FROM order_feed)
    ANTI JOIN order_history USING (row_id)
)
SELECT
    customer_id, ((SELECT max(order_date) FROM lines) - max(order_date))::INTEGER AS recency,
    count(*) * count(*) AS frequency,
    count(*) * coalesce(sum(sales) FILTER (NOT isnan(sales)), 0) AS monetary,
    count(*) FILTER (is_new) AS new_lines
FROM lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
