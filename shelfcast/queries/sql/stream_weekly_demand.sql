SELECT date_block_num, warehouse_id, item_id, item_charac_id,
    sum(item_cnt_day) AS item_cnt_day, avg(item_price) AS item_price, count(*) AS order_lines
FROM enrich_orders
WHERE item_cnt_day >= 0 AND item_cnt_day < 30 AND item_price >= 0 AND item_price < 10000
GROUP BY ALL
