SELECT row_number() OVER (
    ORDER BY arrival NULLS LAST, fabricator_name NULLS LAST, fabricator_id NULLS LAST, warehouse_name NULLS LAST,
        warehouse_id NULLS LAST, reserved_at NULLS LAST, received_at NULLS LAST
) AS sort_position, *
FROM (
    SELECT CASE WHEN regexp_full_match(received_at, '\d\d?\.\d\d?\.(19|20)\d\d ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
        THEN try_strptime(received_at, '%d.%m.%Y %H:%M:%S') END AS arrival, *
    FROM receipt_log
)
