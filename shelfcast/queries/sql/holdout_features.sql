SELECT
    date_block_num, warehouse_id, item_id, item_charac_id, item_price, fabricator_id, item_category_id, delivery,
    coalesce(COLUMNS('.*item_cnt_day_lag_.*'), 0) AS '\0',
    coalesce(COLUMNS('.*item_price_lag_.*'), median(COLUMNS('.*item_price_lag_.*')) OVER (), 0) AS '\0'
FROM lagged_cells
WHERE date_block_num = 143
