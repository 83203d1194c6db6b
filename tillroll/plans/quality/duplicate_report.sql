-- All, unique and surplus rows, and the row ids on several unique rows.
WITH unique_rows AS (
    SELECT DISTINCT * FROM raw_orders
), conflicts AS (
    SELECT row_id FROM unique_rows GROUP BY row_id HAVING count(*) > 1
)
SELECT
    (SELECT count(*) FROM raw_orders) AS total_rows,
    count(*) AS unique_rows,
    (SELECT count(*) FROM raw_orders) - count(*) AS duplicate_rows,
    (SELECT count(row_id) FROM conflicts) AS conflicting_row_ids
FROM unique_rows
