SELECT date_block_num, warehouse_id, item_id, item_charac_id
FROM (SELECT DISTINCT date_block_num, warehouse_id FROM outlier_filter_fixed)
JOIN (SELECT DISTINCT date_block_num, item_id, item_charac_id FROM outlier_filter_fixed) USING (date_block_num)
