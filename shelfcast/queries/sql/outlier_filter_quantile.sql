SELECT * FROM history_lines
WHERE item_cnt_day >= 0 AND item_cnt_day < (SELECT quantity_cap FROM outlier_caps)
    AND item_price >= 0 AND item_price < (SELECT price_cap FROM outlier_caps)
