-- The record lines that fail a check, with the first check they fail.
WITH split AS (
    SELECT *, [
        nullif(if(starts_with(field, '"'),
            replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)
    ] AS f
    FROM order_csv_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
), typed AS (
    SELECT
        *,
        if(f[1] SIMILAR TO '[+-]?\d+', try_cast(f[1] AS BIGINT), NULL) AS row_id,
        if(f[11] SIMILAR TO '[+-]?\d+', try_cast(f[11] AS INTEGER), NULL) AS postal_code,
        if(f[17] SIMILAR TO '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN',
            try_cast(f[17] AS DOUBLE), NULL) AS sales,
        CASE WHEN f[3] SIMILAR TO '\d\d/\d\d/\d{4}' AND f[3] NOT LIKE '%0000'
            THEN try_strptime(f[3], '%d/%m/%Y')::DATE END AS order_date,
        CASE WHEN f[4] SIMILAR TO '\d\d/\d\d/\d{4}' AND f[4] NOT LIKE '%0000'
            THEN try_strptime(f[4], '%d/%m/%Y')::DATE END AS ship_date
    FROM split
)
SELECT file_name, line_no, CASE
    WHEN line_text = header THEN 'header'
    WHEN len(regexp_extract_all(line_text, '"')) % 2 = 1 THEN 'quoting'
    WHEN len(f) <> 17 THEN 'field_count'
    WHEN f[1] IS NOT NULL AND row_id IS NULL THEN 'bad_number'
    WHEN f[11] IS NOT NULL AND postal_code IS NULL THEN 'bad_number'
    WHEN f[17] IS NOT NULL AND isfinite(sales) IS NOT TRUE THEN 'bad_number'
    WHEN f[3] IS NOT NULL AND order_date IS NULL THEN 'bad_date'
    WHEN f[4] IS NOT NULL AND ship_date IS NULL THEN 'bad_date'
END AS reason, line_text
FROM typed
LEFT JOIN (SELECT file_name, line_text AS header FROM order_csv_lines WHERE line_no = 1)
    USING (file_name)
WHERE reason IS NOT NULL
