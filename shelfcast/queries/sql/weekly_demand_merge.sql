SELECT
    date_block_num, warehouse_id, item_id, item_charac_id, sum(item_cnt_day) AS item_cnt_day, count(*) AS order_lines,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS change_kind
FROM merged_lines
GROUP BY date_block_num, warehouse_id, item_id, item_charac_id
