WITH shapes AS (
    SELECT 'order_log' AS table_name, count(*) AS row_count FROM order_log
    UNION ALL SELECT 'item_catalog', count(*) FROM item_catalog
    UNION ALL SELECT 'delivery_times', count(*) FROM delivery_times
    UNION ALL SELECT 'receipt_log', count(*) FROM receipt_log
), cells AS (
    SELECT 'order_log', * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM order_log) ON COLUMNS(*))
    UNION ALL
    SELECT 'item_catalog', * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM item_catalog) ON COLUMNS(*))
    UNION ALL
    SELECT 'delivery_times', * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM delivery_times) ON COLUMNS(*))
    UNION ALL
    SELECT 'receipt_log', * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM receipt_log) ON COLUMNS(*))
), declared AS (
    SELECT table_name, column_name, ordinal_position AS column_position,
        CAST(count(*) OVER (PARTITION BY table_name) AS INTEGER) AS column_count,
        replace(lower(data_type), 'varchar', 'string') AS data_type, row_count
    FROM information_schema.columns JOIN shapes USING (table_name)
), counted AS (
    SELECT declared.*, count(cell) AS present, count(cell) FILTER (
        cell NOT IN ('', '<NULL>') AND (data_type <> 'double' OR isfinite(TRY_CAST(cell AS DOUBLE)))
    ) AS filled_count
    FROM declared LEFT JOIN cells AS named (table_name, column_name, cell) USING (table_name, column_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (present, filled_count),
    row_count - present AS null_count, row_count - filled_count AS missing_count, filled_count
FROM counted
