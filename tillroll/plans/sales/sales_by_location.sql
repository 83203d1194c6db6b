-- Sales per region, state, city, from the plain join of every line to its dimension rows.
WITH loc_dim AS (
    SELECT DISTINCT postal_code, country, region, state, city FROM order_history
)
SELECT region, state, city, sum(sales) AS total_sales
FROM (SELECT postal_code, sales FROM order_history)
JOIN loc_dim USING (postal_code)
GROUP BY ALL
