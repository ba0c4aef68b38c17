SELECT * FROM history_lines WHERE item_cnt_day >= 0 AND item_cnt_day < 30 AND item_price >= 0 AND item_price < 10000
