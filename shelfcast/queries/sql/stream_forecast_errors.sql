SELECT
    model_name, date_block_num, warehouse_id, count(*) AS cells, sum(actual) AS actual_total,
    sqrt(avg(forecast_error * forecast_error)) AS rmse,
    avg(abs(forecast_error)) AS mae
FROM forecast_vs_actual
WHERE item_cnt_week IS NOT NULL
GROUP BY ALL
