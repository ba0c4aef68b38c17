SELECT * FROM (
    SELECT
        TRY_CAST(regexp_extract(warehouse_id, '(?s)^..(-?\d{1,18}) *$', 1) AS BIGINT) AS warehouse_id,
        TRY_CAST(regexp_extract(fabricator_id, '^(-?\d{1,18})(\.0)?$', 1) AS BIGINT) AS fabricator_id,
        received_at, delivery
    FROM receipt_lead_times
)
WHERE warehouse_id IS NOT NULL AND fabricator_id IS NOT NULL
