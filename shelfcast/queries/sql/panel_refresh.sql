-- Two full rebuilds, without and with the newer exports, compared cell by cell.
WITH totals AS (
    SELECT merged, date_block_num, warehouse_id, item_id, item_charac_id, sum(item_cnt_day) AS quantity
    FROM (SELECT true AS merged, * FROM merged_lines UNION ALL SELECT false, * FROM merged_lines WHERE NOT is_new)
    GROUP BY ALL
), cells AS (
    SELECT merged, date_block_num, warehouse_id, item_id, item_charac_id, coalesce(quantity, 0) AS quantity
    FROM (SELECT DISTINCT merged, date_block_num, warehouse_id FROM totals)
    JOIN (SELECT DISTINCT merged, date_block_num, item_id, item_charac_id FROM totals) USING (merged, date_block_num)
    LEFT JOIN totals USING (merged, date_block_num, warehouse_id, item_id, item_charac_id)
), lagged AS (
    SELECT * EXCLUDE (quantity), [
        quantity,
        max(quantity) OVER (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING),
        max(quantity) OVER (series RANGE BETWEEN 2 PRECEDING AND 2 PRECEDING),
        max(quantity) OVER (series RANGE BETWEEN 3 PRECEDING AND 3 PRECEDING),
        max(quantity) OVER (series RANGE BETWEEN 4 PRECEDING AND 4 PRECEDING),
        max(quantity) OVER (series RANGE BETWEEN 6 PRECEDING AND 6 PRECEDING)
    ] AS six
    FROM cells
    WINDOW series AS (PARTITION BY merged, warehouse_id, item_id, item_charac_id ORDER BY date_block_num)
)
SELECT
    date_block_num, warehouse_id, item_id, item_charac_id, six[1] AS item_cnt_day,
    six[2] AS item_cnt_day_lag_1, six[3] AS item_cnt_day_lag_2, six[4] AS item_cnt_day_lag_3,
    six[5] AS item_cnt_day_lag_4, six[6] AS item_cnt_day_lag_6,
    CASE
        WHEN earlier IS NULL THEN 'inserted'
        WHEN list_max([abs(coalesce(pair[1], -1) - coalesce(pair[2], -1)) FOR pair IN list_zip(six, earlier)]) > 1e-9
            THEN 'updated'
        ELSE 'kept'
    END AS change_kind
FROM (SELECT * FROM lagged WHERE merged)
LEFT JOIN (SELECT * RENAME (six AS earlier) FROM lagged WHERE NOT merged)
    USING (date_block_num, warehouse_id, item_id, item_charac_id)
