WITH formats (format, pattern) AS (
    VALUES ('time', '\d\d?\.\d\d?\.(19|20)\d\d ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d'), ('code', '(?s)..-?\d{1,18} *'),
        ('integer', '-?\d{1,18}(\.0)?'), ('decimal', '-?\d{1,18}(\.\d*)?')
), rules (feed, width, place, name, format, required) AS (
    VALUES
        ('orders', 8, 1, 'order_date', 'time', true),
        ('orders', 8, 2, 'item_id', 'code', true),
        ('orders', 8, 3, 'item_charac_id', 'integer', true),
        ('orders', 8, 4, 'warehouse_id', 'code', true),
        ('orders', 8, 5, 'item_cnt_day', 'decimal', true),
        ('receipts', 6, 5, 'reserved_at', 'time', true),
        ('receipts', 6, 6, 'received_at', 'time', true),
        ('catalog_changes', 7, 1, 'item_id', 'code', true),
        ('catalog_changes', 7, 2, 'item_charac_id', 'integer', false),
        ('catalog_changes', 7, 3, 'fabricator_id', 'integer', false),
        ('catalog_changes', 7, 4, 'item_category_id', 'integer', false),
        ('catalog_changes', 7, 5, 'item_price', 'decimal', false)
), checked AS (
    SELECT *, CASE
        WHEN len(fields) <> width THEN 'wrong number of fields'
        WHEN fields[place] IS NULL THEN if(required, 'missing ' || name, NULL)
        WHEN NOT regexp_full_match(fields[place], pattern) THEN 'unreadable ' || name
        WHEN format = 'time' AND try_strptime(fields[place], '%d.%m.%Y %H:%M:%S') IS NULL THEN 'unreadable ' || name
    END AS fault
    FROM export_fields JOIN rules USING (feed) JOIN formats USING (format)
)
SELECT feed, file_name, line_no, exported_at, line_text, arg_min(fault, place) AS reason
FROM checked
WHERE fault IS NOT NULL
GROUP BY ALL
