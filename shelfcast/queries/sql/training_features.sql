SELECT
    attach_encodings.*,
    coalesce(COLUMNS('.*item_cnt_day_lag_.*'), 0) AS '\0',
    coalesce(COLUMNS('.*item_price_lag_.*'), median(COLUMNS('.*item_price_lag_.*')) OVER (), 0) AS '\0'
FROM attach_encodings JOIN lag_features USING (date_block_num, warehouse_id, item_id, item_charac_id)
