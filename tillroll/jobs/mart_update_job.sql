-- Three reports, rebuilt from the history plus the cleaned feed, after all corrections.
WITH unique_rows AS (
    SELECT DISTINCT * FROM raw_orders
), fences AS (
    SELECT
        quantile_disc(sales, 0.25) AS q1, quantile_disc(sales, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM unique_rows
    WHERE NOT isnan(sales)
), arrived AS (
    SELECT DISTINCT * EXCLUDE (sent_at) REPLACE (
        CASE WHEN order_date SIMILAR TO '\d\d/\d\d/\d{4}' AND order_date NOT LIKE '%0000'
            THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_date,
        coalesce(postal_code, (SELECT quantile_disc(postal_code, 0.5) FROM unique_rows))
            AS postal_code
    )
    FROM order_feed
    ANTI JOIN order_history USING (row_id)
    WHERE sales BETWEEN (SELECT lower_fence FROM fences) AND (SELECT upper_fence FROM fences)
), winners AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
    SELECT * FROM (FROM order_history UNION ALL FROM arrived) ANTI JOIN winners USING (row_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at, change_type) FROM winners WHERE change_type <> 'delete'
), lines AS (
    SELECT *, if(sales IS NULL OR isnan(sales), 0, sales) AS amount FROM merged
), reports AS (
    SELECT 'category' AS report, d.category, d.product_name, sum(amount) AS total_sales
    FROM lines
    JOIN (SELECT DISTINCT product_id, product_name, category, sub_category FROM lines) d
        USING (product_id)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'location' AS report, d.region, d.state, d.city, sum(amount) AS total_sales
    FROM lines
    JOIN (SELECT DISTINCT postal_code, country, region, state, city FROM lines) d
        USING (postal_code)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        'monthly' AS report, year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
        sum(amount) AS total_sales
    FROM lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT report, category, product_name, region, state, city, year, month, total_sales FROM reports
