-- The distinct combinations of the location columns.
SELECT DISTINCT postal_code, country, region, state, city
FROM order_history
