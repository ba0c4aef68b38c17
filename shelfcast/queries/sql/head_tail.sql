SELECT 'head' AS list_end, CAST(row_number() OVER (
    ORDER BY (ordered_at, warehouse_id, item_id, item_charac_id, item_cnt_day)
) AS INTEGER) AS place, *
FROM clean_orders QUALIFY place <= 10
UNION ALL
SELECT 'tail', CAST(row_number() OVER (
    ORDER BY (ordered_at, warehouse_id, item_id, item_charac_id, item_cnt_day) DESC
) AS INTEGER) AS place, *
FROM clean_orders QUALIFY place <= 5
