-- The panel of the trimmed history and of the untrimmed holdout week.
WITH lines AS (
    SELECT * FROM outlier_filter_fixed UNION ALL SELECT * FROM enrich_orders WHERE date_block_num = 143
), totals AS (
    SELECT date_block_num, warehouse_id, item_id, item_charac_id,
        sum(item_cnt_day) AS quantity, avg(item_price) AS price
    FROM lines GROUP BY ALL
), cells AS (
    SELECT date_block_num, warehouse_id, item_id, item_charac_id,
        coalesce(quantity, 0) AS item_cnt_day, coalesce(price, 0) AS item_price,
        coalesce(fabricator_id, 0) AS fabricator_id, coalesce(item_category_id, 0) AS item_category_id
    FROM (SELECT DISTINCT date_block_num, warehouse_id FROM lines)
    JOIN (SELECT DISTINCT date_block_num, item_id, item_charac_id FROM lines) USING (date_block_num)
    LEFT JOIN totals USING (date_block_num, warehouse_id, item_id, item_charac_id)
    LEFT JOIN clean_catalog USING (item_id, item_charac_id)
)
SELECT cells.*, coalesce(planned_days, (SELECT avg(delivery) FROM delivery_entries), 0) AS delivery
FROM cells LEFT JOIN planned_routes USING (warehouse_id, fabricator_id)
