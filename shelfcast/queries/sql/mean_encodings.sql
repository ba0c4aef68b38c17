SELECT
    date_block_num, key_name, key_id, variant_id,
    avg(item_price) AS avg_item_price, sum(item_cnt_day) AS sum_item_cnt_day, avg(item_cnt_day) AS avg_item_cnt_day
FROM (
    SELECT 'item_ids_char' AS key_name, item_id AS key_id, item_charac_id AS variant_id, * FROM outlier_filter_fixed
    UNION ALL SELECT 'warehouse_id', warehouse_id, 0, * FROM outlier_filter_fixed
    UNION ALL SELECT 'item_category_id', item_category_id, 0, * FROM outlier_filter_fixed
)
GROUP BY ALL
