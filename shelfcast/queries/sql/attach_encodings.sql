SELECT * FROM weekly_panel
LEFT JOIN (
    SELECT date_block_num, item_id, item_charac_id,
        avg(item_price) AS item_ids_char_avg_item_price,
        sum(item_cnt_day) AS item_ids_char_sum_item_cnt_day,
        avg(item_cnt_day) AS item_ids_char_avg_item_cnt_day
    FROM outlier_filter_fixed GROUP BY ALL
) USING (date_block_num, item_id, item_charac_id)
LEFT JOIN (
    SELECT date_block_num, warehouse_id,
        avg(item_price) AS warehouse_id_avg_item_price,
        sum(item_cnt_day) AS warehouse_id_sum_item_cnt_day,
        avg(item_cnt_day) AS warehouse_id_avg_item_cnt_day
    FROM outlier_filter_fixed GROUP BY ALL
) USING (date_block_num, warehouse_id)
LEFT JOIN (
    SELECT date_block_num, item_category_id,
        avg(item_price) AS item_category_id_avg_item_price,
        sum(item_cnt_day) AS item_category_id_sum_item_cnt_day,
        avg(item_cnt_day) AS item_category_id_avg_item_cnt_day
    FROM outlier_filter_fixed GROUP BY ALL
) USING (date_block_num, item_category_id)
