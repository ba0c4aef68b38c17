SELECT
    warehouse_id, item_id, item_charac_id,
    min(date_block_num) AS first_week,
    max(date_block_num) AS last_week,
    count(*) AS cells,
    count(*) FILTER (item_cnt_day > 0) AS selling_weeks,
    count(*) FILTER (item_cnt_day_lag_1 IS NULL) - 1 AS gaps,
    coalesce(max(next_week - date_block_num - 1), 0) AS longest_gap,
    count(item_cnt_day_lag_1 + item_cnt_day_lag_2 + item_cnt_day_lag_3 + item_cnt_day_lag_4 + item_cnt_day_lag_6)
        AS cells_with_all_lags
FROM (
    SELECT *, lead(date_block_num) OVER (PARTITION BY warehouse_id, item_id, item_charac_id ORDER BY date_block_num)
        AS next_week
    FROM lag_features
)
GROUP BY warehouse_id, item_id, item_charac_id
