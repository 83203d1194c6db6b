-- The first 20 rows of each of the seven reports, from plain joins.
WITH cust_dim AS (
    SELECT DISTINCT customer_id, customer_name, segment FROM order_history
), product_dim AS (
    SELECT DISTINCT product_id, product_name, category, sub_category FROM order_history
), loc_dim AS (
    SELECT DISTINCT postal_code, country, region, state, city FROM order_history
), time_dim AS (
    SELECT DISTINCT
        order_date, year(order_date)::INTEGER AS year, quarter(order_date) AS quarter,
        month(order_date)::INTEGER AS month, weekofyear(order_date)::INTEGER AS week,
        day(order_date)::INTEGER AS day
    FROM order_history
), fact_trans AS (
    SELECT order_id, customer_id, product_id, postal_code, order_date, sales FROM order_history
), reports (report, place, label, total_sales) AS (
    SELECT
        'category',
        row_number() OVER (
            ORDER BY category NULLS FIRST, round(sum(sales), 2) DESC,
                product_name NULLS FIRST
        ),
        concat(category, '|', product_name),
        sum(sales)
    FROM fact_trans JOIN product_dim USING (product_id)
    GROUP BY category, product_name
    UNION ALL
    SELECT
        'sub_category',
        row_number() OVER (
            ORDER BY sub_category NULLS FIRST, round(sum(sales), 2) DESC,
                product_name NULLS FIRST
        ),
        concat(sub_category, '|', product_name),
        sum(sales)
    FROM fact_trans JOIN product_dim USING (product_id)
    GROUP BY sub_category, product_name
    UNION ALL
    SELECT
        'location_segment',
        row_number() OVER (
            ORDER BY round(sum(sales), 2) DESC, country NULLS FIRST, region NULLS FIRST,
                state NULLS FIRST, city NULLS FIRST, segment NULLS FIRST
        ),
        concat(country, '|', region, '|', state, '|', city, '|', segment),
        sum(sales)
    FROM fact_trans JOIN cust_dim USING (customer_id) JOIN loc_dim USING (postal_code)
    GROUP BY country, region, state, city, segment
    UNION ALL
    SELECT
        'monthly',
        row_number() OVER (
            ORDER BY year, month
        ),
        concat(year, '|', month),
        sum(sales)
    FROM fact_trans JOIN time_dim USING (order_date)
    GROUP BY year, month
    UNION ALL
    SELECT
        'quarterly',
        row_number() OVER (
            ORDER BY year, quarter
        ),
        concat(year, '|', quarter),
        sum(sales)
    FROM fact_trans JOIN time_dim USING (order_date)
    GROUP BY year, quarter
    UNION ALL
    SELECT
        'yearly',
        row_number() OVER (
            ORDER BY year
        ),
        concat(year),
        sum(sales)
    FROM fact_trans JOIN time_dim USING (order_date)
    GROUP BY year
    UNION ALL
    SELECT
        'location',
        row_number() OVER (
            ORDER BY round(sum(sales), 2) DESC, region NULLS FIRST, state NULLS FIRST,
                city NULLS FIRST
        ),
        concat(region, '|', state, '|', city),
        sum(sales)
    FROM fact_trans JOIN loc_dim USING (postal_code)
    GROUP BY region, state, city
)
SELECT report, place::INTEGER AS position, label, total_sales
FROM reports
WHERE place <= 20
