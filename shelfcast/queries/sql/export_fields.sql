-- The data lines of all three kinds of export, split into unquoted fields.
WITH lines AS (
    SELECT 'orders' AS feed, ';' AS mark, * FROM order_files
    UNION SELECT 'receipts', ';', * FROM receipt_files
    UNION SELECT 'catalog_changes', CASE WHEN file_name IN (
        SELECT file_name FROM catalog_files WHERE line_no = 1 AND NOT contains(line_text, ';')
    ) THEN ',' ELSE ';' END, * FROM catalog_files
)
SELECT
    feed, file_name, line_no, exported_at, line_text,
    [
        CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || mark, replace('("(?:[^"]|"")*"|[^;]*);', ';', mark), 1)
    ] AS texts,
    [nullif(nullif(field, ''), '<NULL>') FOR field IN texts] AS fields
FROM lines
WHERE line_no > 1 AND line_text <> ''
