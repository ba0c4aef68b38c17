SELECT model_name, date_block_num, warehouse_id, item_id, item_charac_id, item_cnt_week
FROM (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(warehouse_id, '(?s)^..(-?\d{1,18}) *$', 1) AS BIGINT) AS warehouse_id,
        TRY_CAST(regexp_extract(item_id, '(?s)^..(-?\d{1,18}) *$', 1) AS BIGINT) AS item_id
    )
    FROM issued_forecasts
)
WHERE warehouse_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(item_cnt_week)
QUALIFY row_number() OVER (
    PARTITION BY model_name, date_block_num, warehouse_id, item_id, item_charac_id
    ORDER BY issued_at DESC, item_cnt_week DESC
) = 1
