-- Sales at five depths of place, each row matched to its parent for the share.
WITH places AS (
    SELECT
        4 - bit_count(grouping(country, region, state, city)) AS depth,
        country, region, state, city, count(*) AS lines, sum(sales) AS total_sales
    FROM order_history
    GROUP BY ROLLUP (country, region, state, city)
    HAVING count(*) > 0
), paths AS (
    SELECT *, [country, region, state, city][1:depth] AS path FROM places
)
SELECT
    child.depth::INTEGER AS depth, child.* EXCLUDE (depth, path),
    if(round(parent.total_sales, 2) = 0, NULL, child.total_sales / parent.total_sales)
        AS share_of_parent
FROM paths child
LEFT JOIN paths parent
    ON parent.depth = child.depth - 1
    AND parent.path IS NOT DISTINCT FROM child.path[1:child.depth - 1]
