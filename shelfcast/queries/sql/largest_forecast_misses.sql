SELECT
    model_name, date_block_num, warehouse_id, item_id, item_charac_id,
    CAST(row_number() OVER (
        PARTITION BY model_name, warehouse_id
        ORDER BY round(abs(forecast_error), 6) DESC, date_block_num, item_id, item_charac_id
    ) AS INTEGER) AS miss_rank,
    actual, item_cnt_week, forecast_error
FROM forecast_vs_actual
WHERE item_cnt_week IS NOT NULL
QUALIFY miss_rank <= 10
