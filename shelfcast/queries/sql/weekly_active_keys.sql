SELECT
    date_block_num,
    array_to_string(list_sort(list(DISTINCT warehouse_id)), ',') AS warehouse_list,
    count(DISTINCT warehouse_id) AS warehouses,
    count(DISTINCT (item_id, item_charac_id)) AS skus,
    count(DISTINCT (item_id, item_charac_id)) FILTER (date_block_num = first_week) AS new_skus,
    warehouses * skus AS grid_cells,
    count(DISTINCT (warehouse_id, item_id, item_charac_id)) AS filled_cells
FROM (SELECT *, min(date_block_num) OVER (PARTITION BY item_id, item_charac_id) AS first_week FROM outlier_filter_fixed)
GROUP BY date_block_num
