-- Each line weighted by the dimension rows it would join, summed per join.
WITH cust_dim AS (
    SELECT DISTINCT customer_id, customer_name, segment FROM order_history
), product_dim AS (
    SELECT DISTINCT product_id, product_name, category, sub_category FROM order_history
), loc_dim AS (
    SELECT DISTINCT postal_code, country, region, state, city FROM order_history
), matches AS (
    SELECT
        sales,
        (SELECT count(*) FROM cust_dim d WHERE d.customer_id = f.customer_id) AS customer,
        (SELECT count(*) FROM product_dim d WHERE d.product_id = f.product_id) AS product,
        (SELECT count(*) FROM loc_dim d WHERE d.postal_code = f.postal_code) AS location,
        (order_date IS NOT NULL)::BIGINT AS "time"
    FROM order_history f
), weights AS (
    UNPIVOT (SELECT *, customer * location AS customer_location FROM matches)
    ON COLUMNS(* EXCLUDE (sales)) INTO NAME join_path VALUE weight
)
SELECT
    join_path,
    count(weight) AS fact_lines,
    coalesce(sum(sales), 0) AS fact_sales,
    count(*) FILTER (weight = 0) AS dropped_lines,
    coalesce(sum(sales) FILTER (weight = 0), 0) AS dropped_sales,
    count(*) FILTER (weight > 1) AS multiplied_lines,
    coalesce(sum(weight), 0)::BIGINT AS joined_rows,
    coalesce(sum(weight * sales), 0) AS joined_sales
FROM (VALUES ('customer'), ('product'), ('location'), ('time'), ('customer_location'))
    AS paths (join_path)
LEFT JOIN weights USING (join_path)
GROUP BY join_path
