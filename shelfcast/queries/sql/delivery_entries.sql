SELECT * FROM (
    SELECT TRY_CAST(regexp_extract(warehouse_id, '(?s)^..(-?\d{1,18}) *$', 1) AS BIGINT) AS warehouse_id,
        fabricator_id, delivery
    FROM delivery_times
)
WHERE warehouse_id IS NOT NULL AND fabricator_id IS NOT NULL AND isfinite(delivery)
