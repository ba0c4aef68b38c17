SELECT
    ordered_at, date_block_num, warehouse_number AS warehouse_id, item_number AS item_id, item_charac_id, item_cnt_day
FROM parsed_orders
WHERE bad_column IS NULL
