WITH scored AS (
    SELECT * FROM forecast_vs_actual LEFT JOIN clean_catalog USING (item_id, item_charac_id)
    WHERE item_cnt_week IS NOT NULL
), segmented AS (
    SELECT 'all' AS segment, 0 AS segment_id, model_name, forecast_error FROM scored
    UNION ALL SELECT 'warehouse', warehouse_id, model_name, forecast_error FROM scored
    UNION ALL SELECT 'category', coalesce(item_category_id, 0), model_name, forecast_error FROM scored
    UNION ALL SELECT 'fabricator', coalesce(fabricator_id, 0), model_name, forecast_error FROM scored
)
SELECT
    segment, segment_id, model_name, count(*) AS cells,
    sqrt(avg(forecast_error * forecast_error)) AS rmse,
    avg(abs(forecast_error)) AS mae,
    avg(forecast_error) AS bias,
    CAST(row_number() OVER (PARTITION BY segment, segment_id ORDER BY round(rmse, 6), model_name) AS INTEGER)
        AS model_rank
FROM segmented
GROUP BY segment, segment_id, model_name
