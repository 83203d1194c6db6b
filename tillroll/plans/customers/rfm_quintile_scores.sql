-- Scores from the number of dated customers who are strictly worse on each measure.
WITH scores AS (
    SELECT
        customer_id,
        1 + 5 * (rank() OVER (ORDER BY max(order_date)) - 1) // count(*) OVER () AS r,
        1 + 5 * (rank() OVER (ORDER BY count(*)) - 1) // count(*) OVER () AS f,
        1 + 5 * (rank() OVER (ORDER BY round(sum(sales), 2)) - 1) // count(*) OVER () AS m
    FROM order_history
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING max(order_date) IS NOT NULL
)
SELECT
    customer_id, r::INTEGER AS r_score, f::INTEGER AS f_score, m::INTEGER AS m_score,
    concat(r, f, m) AS rfm_code
FROM scores
