-- Every raw order line beside what can be read of it.
SELECT
    *,
    CASE WHEN regexp_full_match(order_date, '\d\d?\.\d\d?\.(19|20)\d\d ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
        THEN try_strptime(order_date, '%d.%m.%Y %H:%M:%S') END AS ordered_at,
    CAST(weekofyear(ordered_at) + 52 * (year(ordered_at) - 2018) AS INTEGER) AS date_block_num,
    TRY_CAST(regexp_extract(item_id, '(?s)^..(-?\d{1,18}) *$', 1) AS BIGINT) AS item_number,
    TRY_CAST(regexp_extract(warehouse_id, '(?s)^..(-?\d{1,18}) *$', 1) AS BIGINT) AS warehouse_number,
    CASE
        WHEN ordered_at IS NULL THEN 'order_date'
        WHEN item_number IS NULL THEN 'item_id'
        WHEN item_charac_id IS NULL THEN 'item_charac_id'
        WHEN warehouse_number IS NULL THEN 'warehouse_id'
        WHEN isfinite(item_cnt_day) IS NOT TRUE THEN 'item_cnt_day'
    END AS bad_column
FROM order_log
