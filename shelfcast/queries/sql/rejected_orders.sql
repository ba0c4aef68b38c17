SELECT
    order_date, item_id, item_charac_id, warehouse_id,
    CASE WHEN isfinite(item_cnt_day) THEN item_cnt_day END AS item_cnt_day,
    bad_column,
    CASE WHEN bad_text NOT IN ('', '<NULL>') THEN 'unreadable' ELSE 'missing' END AS reason
FROM (
    SELECT *, CASE bad_column
        WHEN 'order_date' THEN order_date WHEN 'item_id' THEN item_id WHEN 'warehouse_id' THEN warehouse_id
    END AS bad_text
    FROM parsed_orders
)
WHERE bad_column IS NOT NULL
