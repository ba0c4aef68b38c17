SELECT
    date_block_num,
    count(*) AS order_lines,
    count(DISTINCT warehouse_id) AS warehouses,
    count(DISTINCT sku) AS skus,
    CAST(sum(count(DISTINCT sku) FILTER (date_block_num = first_week)) OVER (ORDER BY date_block_num) AS BIGINT)
        AS skus_to_date,
    warehouses * skus AS grid_cells
FROM (
    SELECT *, (item_id, item_charac_id) AS sku,
        min(date_block_num) OVER (PARTITION BY item_id, item_charac_id) AS first_week
    FROM clean_orders
)
GROUP BY date_block_num
