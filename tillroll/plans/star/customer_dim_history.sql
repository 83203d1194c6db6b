-- The periods in which a customer's name and segment stayed the same.
WITH purchases AS (
    SELECT * FROM order_history WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), days AS (
    SELECT customer_id, order_date, customer_name, segment
    FROM purchases
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, order_date
        ORDER BY row_id DESC NULLS LAST, customer_name NULLS LAST, segment NULLS LAST
    ) = 1
), starts AS (
    SELECT * FROM days
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY order_date)
    QUALIFY row_number() OVER earlier = 1
        OR customer_name IS DISTINCT FROM lag(customer_name) OVER earlier
        OR segment IS DISTINCT FROM lag(segment) OVER earlier
)
SELECT
    customer_id, (row_number() OVER in_time)::INTEGER AS version_no, customer_name, segment,
    order_date AS valid_from, lead(order_date) OVER in_time AS valid_to,
    lead(order_date) OVER in_time IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date)
