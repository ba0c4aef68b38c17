SELECT
    *,
    date_diff('second', reserved_at, received_at) AS difference_seconds,
    CAST(floor(difference_seconds / 86400) AS INTEGER) AS delivery
FROM (
    SELECT
        nullif(nullif(fabricator_name, ''), '<NULL>') AS fabricator_name,
        nullif(nullif(fabricator_id, ''), '<NULL>') AS fabricator_id,
        nullif(nullif(warehouse_name, ''), '<NULL>') AS warehouse_name,
        nullif(nullif(warehouse_id, ''), '<NULL>') AS warehouse_id,
        CASE WHEN regexp_full_match(reserved_at, '\d\d?\.\d\d?\.(19|20)\d\d ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN try_strptime(reserved_at, '%d.%m.%Y %H:%M:%S') END AS reserved_at,
        CASE WHEN regexp_full_match(received_at, '\d\d?\.\d\d?\.(19|20)\d\d ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN try_strptime(received_at, '%d.%m.%Y %H:%M:%S') END AS received_at
    FROM receipt_log
)
WHERE reserved_at IS NOT NULL AND received_at IS NOT NULL
