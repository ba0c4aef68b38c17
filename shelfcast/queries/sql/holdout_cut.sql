SELECT
    CASE WHEN date_block_num = 143 THEN 'test' ELSE 'train' END AS split,
    order_date,
    nullif(item_id, '') AS item_id,
    item_charac_id,
    nullif(warehouse_id, '') AS warehouse_id,
    CASE WHEN NOT isnan(item_cnt_day) THEN item_cnt_day END AS item_cnt_day,
    nullif(COLUMNS('.*_name'), '') AS '\0'
FROM parsed_orders
WHERE date_block_num <= 143
