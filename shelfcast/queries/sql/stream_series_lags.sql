SELECT
    warehouse_id, item_id, item_charac_id, next_week,
    coalesce(sum(item_cnt_day) FILTER (date_block_num = next_week - 1), 0) AS item_cnt_day_lag_1,
    coalesce(sum(item_cnt_day) FILTER (date_block_num = next_week - 2), 0) AS item_cnt_day_lag_2,
    coalesce(sum(item_cnt_day) FILTER (date_block_num = next_week - 3), 0) AS item_cnt_day_lag_3,
    coalesce(sum(item_cnt_day) FILTER (date_block_num = next_week - 4), 0) AS item_cnt_day_lag_4,
    coalesce(sum(item_cnt_day) FILTER (date_block_num = next_week - 6), 0) AS item_cnt_day_lag_6,
    CAST(sum(order_lines) AS BIGINT) AS order_lines
FROM (
    SELECT *, max(date_block_num) OVER (PARTITION BY warehouse_id, item_id, item_charac_id) + 1 AS next_week
    FROM stream_weekly_demand
)
GROUP BY ALL
