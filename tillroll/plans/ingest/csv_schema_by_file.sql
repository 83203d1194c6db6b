-- The narrowest type that fits all values under each field of each file's header.
WITH split AS (
    SELECT *, [
        nullif(if(starts_with(field, '"'),
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)
    ] AS f
    FROM order_csv_lines
    WHERE line_no = 1 OR (line_no > 1 AND trim(line_text, ' ') <> '')
), fields AS (
    SELECT file_name, line_no, generate_subscripts(f, 1)::INTEGER AS position, unnest(f) AS text
    FROM split
)
SELECT
    header.file_name, header.position, replace(coalesce(header.text, ''), ' ', '_') AS column_name,
    CASE
        WHEN count(body.text) = 0 THEN 'string'
        WHEN bool_or(body.text NOT SIMILAR TO '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN')
            THEN 'string'
        WHEN bool_or(body.text NOT SIMILAR TO '[+-]?\d+') THEN 'double'
        WHEN bool_or(try_cast(body.text AS BIGINT) IS NULL) THEN 'double'
        WHEN bool_or(try_cast(body.text AS INTEGER) IS NULL) THEN 'bigint'
        ELSE 'int'
    END AS inferred_type,
    count(body.text) AS filled
FROM (FROM fields WHERE line_no = 1) AS header
LEFT JOIN (FROM fields WHERE line_no > 1 AND text IS NOT NULL) AS body USING (file_name, position)
GROUP BY header.file_name, header.position, header.text
