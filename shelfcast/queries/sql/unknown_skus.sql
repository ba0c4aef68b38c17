SELECT
    item_id, item_charac_id,
    count(*) AS order_lines,
    sum(item_cnt_day) AS quantity,
    min(date_block_num) AS first_week,
    max(date_block_num) AS last_week,
    item_id IN (SELECT item_id FROM clean_catalog) AS item_listed
FROM clean_orders ANTI JOIN clean_catalog USING (item_id, item_charac_id)
GROUP BY item_id, item_charac_id
