SELECT
    model_name, date_block_num,
    count(item_cnt_week) AS cells,
    sum(item_cnt_week) AS forecast_total,
    sum(actual) FILTER (item_cnt_week IS NOT NULL) AS actual_total,
    sqrt(avg(forecast_error * forecast_error)) AS rmse,
    avg(abs(forecast_error)) AS mae,
    avg(forecast_error) AS bias,
    count(*) - cells AS uncovered_cells,
    coalesce(sum(actual) FILTER (item_cnt_week IS NULL), 0) AS uncovered_quantity
FROM forecast_vs_actual
GROUP BY model_name, date_block_num
