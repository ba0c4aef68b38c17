SELECT
    CASE WHEN date_block_num <= 110 THEN 'train' WHEN date_block_num <= 138 THEN 'validation' ELSE 'test' END AS split,
    date_block_num, warehouse_id, item_id, item_charac_id, item_cnt_day, fabricator_id, item_category_id, delivery,
    COLUMNS('_lag_')
FROM (
    SELECT * FROM training_features WHERE date_block_num BETWEEN 26 AND 138
    UNION ALL BY NAME
    SELECT * FROM holdout_features
)
