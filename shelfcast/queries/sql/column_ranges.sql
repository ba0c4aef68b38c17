SELECT
    min(ordered_at) AS min_ordered_at, max(ordered_at) AS max_ordered_at,
    min(date_block_num) AS min_date_block_num, max(date_block_num) AS max_date_block_num,
    min(warehouse_id) AS min_warehouse_id, max(warehouse_id) AS max_warehouse_id,
    min(item_cnt_day) AS min_item_cnt_day, max(item_cnt_day) AS max_item_cnt_day,
    min(item_price) AS min_item_price, max(item_price) AS max_item_price,
    min(fabricator_id) AS min_fabricator_id, max(fabricator_id) AS max_fabricator_id,
    min(item_category_id) AS min_item_category_id, max(item_category_id) AS max_item_category_id,
    min([item_id, item_charac_id])[1] AS first_item_id, min([item_id, item_charac_id])[2] AS first_item_charac_id,
    max([item_id, item_charac_id])[1] AS last_item_id, max([item_id, item_charac_id])[2] AS last_item_charac_id
FROM outlier_filter_fixed
