WITH errors AS (
    SELECT
        split,
        (SELECT coalesce(avg(item_cnt_day), 0) FROM feature_snapshot WHERE split = 'train') - item_cnt_day
            AS train_mean,
        item_cnt_day_lag_1 - item_cnt_day AS last_week,
        (item_cnt_day_lag_1 + item_cnt_day_lag_2 + item_cnt_day_lag_3 + item_cnt_day_lag_4) / 4 - item_cnt_day
            AS four_week_mean
    FROM feature_snapshot
    WHERE split <> 'test'
)
SELECT
    model_name, split, count(*) AS cells,
    sqrt(avg(forecast_error * forecast_error)) AS rmse,
    avg(abs(forecast_error)) AS mae
FROM (UNPIVOT errors ON COLUMNS(* EXCLUDE (split)) INTO NAME model_name VALUE forecast_error)
GROUP BY ALL
