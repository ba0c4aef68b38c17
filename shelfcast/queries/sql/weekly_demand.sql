SELECT date_block_num, warehouse_id, item_id, item_charac_id,
    sum(item_cnt_day) AS item_cnt_day, avg(item_price) AS item_price, count(*) AS order_lines
FROM outlier_filter_fixed
GROUP BY ALL
