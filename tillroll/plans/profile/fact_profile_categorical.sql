-- Counts and the most frequent value of the fact table's id and date columns.
WITH counts AS (
    SELECT column_name, text, count(*) AS n
    FROM (
        UNPIVOT (
            SELECT order_id, customer_id, product_id, order_date::VARCHAR AS order_date
            FROM order_history
        ) ON COLUMNS(*) INTO NAME column_name VALUE text
    )
    GROUP BY ALL
)
SELECT
    column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(text) AS unique_count,
    first(text ORDER BY n DESC, text) AS top_value, max(n) AS top_count
FROM (VALUES ('order_id'), ('customer_id'), ('product_id'), ('order_date')) AS names (column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
