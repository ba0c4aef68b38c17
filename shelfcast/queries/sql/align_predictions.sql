SELECT
    date_block_num, warehouse_id, item_id, item_charac_id,
    max(item_cnt_week) FILTER (model_name = 'ridge') AS ridge_pred,
    max(item_cnt_week) FILTER (model_name = 'boosted') AS boosted_pred,
    max(item_cnt_week) FILTER (model_name = 'forest') AS forest_pred,
    max(item_cnt_week) FILTER (model_name = 'stack') AS stack_pred,
    CAST(count(*) AS INTEGER) AS model_count,
    max(actual) AS actual
FROM forecast_vs_actual
WHERE item_cnt_week IS NOT NULL AND model_name IN ('ridge', 'boosted', 'forest', 'stack')
GROUP BY ALL
