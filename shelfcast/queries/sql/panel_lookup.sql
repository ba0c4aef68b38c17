SELECT
    weekly_panel.*,
    [item_cnt_day_lag_1, item_cnt_day_lag_2, item_cnt_day_lag_3][143 - weekly_panel.date_block_num] AS holdout_lag
FROM weekly_panel LEFT JOIN holdout_features USING (warehouse_id, item_id, item_charac_id)
WHERE warehouse_id = 3 AND item_id = 508 AND item_charac_id = 1 AND weekly_panel.date_block_num IN (140, 141, 142)
