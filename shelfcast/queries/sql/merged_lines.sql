-- The lines within the fixed caps, of the log and of the newer exports.
SELECT * FROM (
    SELECT false AS is_new, date_block_num, warehouse_id, item_id, item_charac_id, item_cnt_day, item_price
    FROM enrich_orders
    UNION ALL
    SELECT true, date_block_num, warehouse_id, item_id, item_charac_id, item_cnt_day, coalesce(item_price, 0)
    FROM load_order_files LEFT JOIN clean_catalog USING (item_id, item_charac_id)
)
WHERE item_cnt_day >= 0 AND item_cnt_day < 30 AND item_price >= 0 AND item_price < 10000
