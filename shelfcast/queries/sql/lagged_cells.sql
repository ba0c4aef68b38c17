-- The cells of the history and of the holdout week, with their lags out of the history.
SELECT * FROM panel_cells
LEFT JOIN (
    SELECT date_block_num + 1 AS date_block_num, warehouse_id, item_id, item_charac_id,
        COLUMNS('.*(avg_item_price|item_cnt_day)') AS '\0_lag_1'
    FROM attach_encodings
) USING (date_block_num, warehouse_id, item_id, item_charac_id)
LEFT JOIN (
    SELECT date_block_num + 2 AS date_block_num, warehouse_id, item_id, item_charac_id,
        COLUMNS('.*(avg_item_price|item_cnt_day)') AS '\0_lag_2'
    FROM attach_encodings
) USING (date_block_num, warehouse_id, item_id, item_charac_id)
LEFT JOIN (
    SELECT date_block_num + 3 AS date_block_num, warehouse_id, item_id, item_charac_id,
        COLUMNS('.*(avg_item_price|item_cnt_day)') AS '\0_lag_3'
    FROM attach_encodings
) USING (date_block_num, warehouse_id, item_id, item_charac_id)
LEFT JOIN (
    SELECT date_block_num + 4 AS date_block_num, warehouse_id, item_id, item_charac_id,
        COLUMNS('.*(avg_item_price|item_cnt_day)') AS '\0_lag_4'
    FROM attach_encodings
) USING (date_block_num, warehouse_id, item_id, item_charac_id)
LEFT JOIN (
    SELECT date_block_num + 6 AS date_block_num, warehouse_id, item_id, item_charac_id,
        COLUMNS('.*(avg_item_price|item_cnt_day)') AS '\0_lag_6'
    FROM attach_encodings
) USING (date_block_num, warehouse_id, item_id, item_charac_id)
