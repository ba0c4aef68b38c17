SELECT
    count(*) AS receipts,
    count(DISTINCT nullif(nullif(fabricator_name, ''), '<NULL>')) AS fabricator_names,
    count(DISTINCT nullif(nullif(warehouse_name, ''), '<NULL>')) AS warehouse_names,
    count(DISTINCT TRY_CAST(regexp_extract(fabricator_id, '^(-?\d{1,18})(\.0)?$', 1) AS BIGINT)) AS fabricator_numbers,
    count(DISTINCT TRY_CAST(regexp_extract(warehouse_id, '(?s)^..(-?\d{1,18}) *$', 1) AS BIGINT)) AS warehouse_numbers
FROM receipt_log
