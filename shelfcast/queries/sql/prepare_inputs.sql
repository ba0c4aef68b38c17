SELECT table_name, rows_in, rows_kept, rows_in - rows_kept AS rows_dropped, CAST(zero_filled AS BIGINT) AS zero_filled
FROM (
    SELECT 'order_log', (SELECT count(*) FROM order_log), count(*), 0 FROM clean_orders
    UNION ALL
    SELECT 'item_catalog', (SELECT count(*) FROM item_catalog), count(*), coalesce(sum(filled), 0) FROM catalog_entries
    UNION ALL
    SELECT 'delivery_times', (SELECT count(*) FROM delivery_times), count(*), 0 FROM delivery_entries
) AS accounts (table_name, rows_in, rows_kept, zero_filled)
