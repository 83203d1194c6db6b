-- Each distinct row with the number of its copies.
SELECT *, count(*) AS copies
FROM raw_orders
GROUP BY ALL
