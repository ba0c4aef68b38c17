SELECT split, date_block_num, warehouse_id, item_id, item_charac_id, item_cnt_day AS label, CAST([
    warehouse_id, date_block_num, fabricator_id, item_category_id, delivery, item_ids_char_avg_item_price_lag_1,
    item_ids_char_sum_item_cnt_day_lag_1, item_ids_char_avg_item_cnt_day_lag_1, warehouse_id_avg_item_price_lag_1,
    warehouse_id_sum_item_cnt_day_lag_1, warehouse_id_avg_item_cnt_day_lag_1, item_category_id_avg_item_price_lag_1,
    item_category_id_sum_item_cnt_day_lag_1, item_category_id_avg_item_cnt_day_lag_1, item_cnt_day_lag_1,
    item_ids_char_avg_item_price_lag_2, item_ids_char_sum_item_cnt_day_lag_2, item_ids_char_avg_item_cnt_day_lag_2,
    warehouse_id_avg_item_price_lag_2, warehouse_id_sum_item_cnt_day_lag_2, warehouse_id_avg_item_cnt_day_lag_2,
    item_category_id_avg_item_price_lag_2, item_category_id_sum_item_cnt_day_lag_2,
    item_category_id_avg_item_cnt_day_lag_2, item_cnt_day_lag_2, item_ids_char_avg_item_price_lag_3,
    item_ids_char_sum_item_cnt_day_lag_3, item_ids_char_avg_item_cnt_day_lag_3, warehouse_id_avg_item_price_lag_3,
    warehouse_id_sum_item_cnt_day_lag_3, warehouse_id_avg_item_cnt_day_lag_3, item_category_id_avg_item_price_lag_3,
    item_category_id_sum_item_cnt_day_lag_3, item_category_id_avg_item_cnt_day_lag_3, item_cnt_day_lag_3,
    item_ids_char_avg_item_price_lag_4, item_ids_char_sum_item_cnt_day_lag_4, item_ids_char_avg_item_cnt_day_lag_4,
    warehouse_id_avg_item_price_lag_4, warehouse_id_sum_item_cnt_day_lag_4, warehouse_id_avg_item_cnt_day_lag_4,
    item_category_id_avg_item_price_lag_4, item_category_id_sum_item_cnt_day_lag_4,
    item_category_id_avg_item_cnt_day_lag_4, item_cnt_day_lag_4, item_ids_char_avg_item_price_lag_6,
    item_ids_char_sum_item_cnt_day_lag_6, item_ids_char_avg_item_cnt_day_lag_6, warehouse_id_avg_item_price_lag_6,
    warehouse_id_sum_item_cnt_day_lag_6, warehouse_id_avg_item_cnt_day_lag_6, item_category_id_avg_item_price_lag_6,
    item_category_id_sum_item_cnt_day_lag_6, item_category_id_avg_item_cnt_day_lag_6, item_cnt_day_lag_6, item_id,
    item_charac_id
] AS DOUBLE[]) AS features
FROM feature_snapshot
