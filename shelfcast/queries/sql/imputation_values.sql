SELECT
    * EXCLUDE (value_count),
    CASE WHEN contains(column_name, 'item_cnt') THEN 0 ELSE coalesce(median_value, 0) END AS fill_value,
    CASE WHEN contains(column_name, 'item_category_id') THEN 0 ELSE fill_value END AS production_fill_value
FROM lag_summary
