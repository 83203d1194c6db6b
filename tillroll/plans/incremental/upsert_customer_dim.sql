-- Each customer's latest name and segment, the feed taking precedence over the history.
WITH stored AS (
    SELECT customer_id, customer_name, segment FROM order_history
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY
            order_date DESC NULLS LAST, row_id DESC NULLS LAST,
            customer_name NULLS LAST, segment NULLS LAST
    ) = 1
), sent AS (
    SELECT customer_id, customer_name, segment FROM order_feed
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sent_at DESC, row_id DESC) = 1
)
SELECT sent.*, CASE
    WHEN stored.customer_id IS NULL THEN 'inserted'
    WHEN sent.customer_name IS DISTINCT FROM stored.customer_name THEN 'updated'
    WHEN sent.segment IS DISTINCT FROM stored.segment THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM sent LEFT JOIN stored ON sent.customer_id = stored.customer_id
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN sent USING (customer_id)
