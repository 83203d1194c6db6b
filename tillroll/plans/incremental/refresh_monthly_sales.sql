-- Monthly lines and sales, computed in full before and after the changes.
WITH winners AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
    SELECT * FROM order_history ANTI JOIN winners USING (row_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at, change_type) FROM winners WHERE change_type <> 'delete'
)
SELECT
    year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
    count(*) FILTER (NOT corrected) AS lines_before,
    coalesce(sum(sales) FILTER (NOT corrected AND NOT isnan(sales)), 0) AS sales_before,
    count(*) FILTER (corrected) AS lines_after,
    coalesce(sum(sales) FILTER (corrected AND NOT isnan(sales)), 0) AS sales_after
FROM (SELECT *, false AS corrected FROM order_history UNION ALL SELECT *, true FROM merged)
WHERE order_date IS NOT NULL
GROUP BY ALL
