WITH ordered AS (
    SELECT date_block_num, warehouse_id, item_id, item_charac_id, sum(item_cnt_day) AS quantity
    FROM clean_orders GROUP BY ALL
), cells AS (
    SELECT model_name, date_block_num, warehouse_id, item_id, item_charac_id FROM prediction_export
    UNION
    SELECT model_name, date_block_num, warehouse_id, item_id, item_charac_id
    FROM ordered JOIN (SELECT DISTINCT model_name, date_block_num FROM prediction_export) USING (date_block_num)
)
SELECT cells.*, coalesce(quantity, 0) AS actual, item_cnt_week, item_cnt_week - actual AS forecast_error
FROM cells
LEFT JOIN ordered USING (date_block_num, warehouse_id, item_id, item_charac_id)
LEFT JOIN prediction_export USING (model_name, date_block_num, warehouse_id, item_id, item_charac_id)
