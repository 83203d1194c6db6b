-- Sales per country, region, state, city, segment, from the plain join of every line to its
-- dimension rows.
WITH cust_dim AS (
    SELECT DISTINCT customer_id, customer_name, segment FROM order_history
), loc_dim AS (
    SELECT DISTINCT postal_code, country, region, state, city FROM order_history
)
SELECT country, region, state, city, segment, sum(sales) AS total_sales
FROM (SELECT customer_id, postal_code, sales FROM order_history)
JOIN cust_dim USING (customer_id)
JOIN loc_dim USING (postal_code)
GROUP BY ALL
