SELECT
    CASE
        WHEN date_block_num <= 25 THEN 'stale'
        WHEN date_block_num <= 110 THEN 'train'
        WHEN date_block_num <= 138 THEN 'validation'
        ELSE 'unused'
    END AS split,
    min(date_block_num) AS first_week,
    max(date_block_num) AS last_week,
    count(DISTINCT date_block_num) AS week_count,
    count(*) AS cells,
    count(*) FILTER (item_cnt_day = 0) AS zero_cells,
    count(DISTINCT (warehouse_id, item_id, item_charac_id)) AS series_count,
    sum(item_cnt_day) AS quantity
FROM weekly_panel
GROUP BY split
