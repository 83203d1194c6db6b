-- The raw extract, unchanged except that empty text is null.
SELECT * REPLACE (
    nullif(order_id, '') AS order_id,
    nullif(order_date, '') AS order_date,
    nullif(ship_date, '') AS ship_date,
    nullif(customer_id, '') AS customer_id,
    nullif(customer_name, '') AS customer_name,
    nullif(segment, '') AS segment,
    nullif(country, '') AS country,
    nullif(city, '') AS city,
    nullif(state, '') AS state,
    nullif(region, '') AS region,
    nullif(product_id, '') AS product_id,
    nullif(category, '') AS category,
    nullif(sub_category, '') AS sub_category,
    nullif(product_name, '') AS product_name
)
FROM raw_orders
