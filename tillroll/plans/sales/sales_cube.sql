-- Lines, orders, customers and sales for all subsets of the four axes.
SELECT
    grouping(year, category, segment, region)::INTEGER AS rolled_up,
    year, category, segment, region, count(*) AS lines, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers, sum(sales) AS total_sales
FROM (SELECT *, year(order_date)::INTEGER AS year FROM order_history)
GROUP BY CUBE (year, category, segment, region)
HAVING count(*) > 0
