WITH typed AS (
    SELECT
        file_name,
        fields[1] AS fabricator_name, fields[2] AS fabricator_id,
        fields[3] AS warehouse_name, fields[4] AS warehouse_id,
        CASE WHEN regexp_full_match(fields[5], '\d\d?\.\d\d?\.(19|20)\d\d ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN try_strptime(fields[5], '%d.%m.%Y %H:%M:%S') END AS reserved_at,
        CASE WHEN regexp_full_match(fields[6], '\d\d?\.\d\d?\.(19|20)\d\d ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN try_strptime(fields[6], '%d.%m.%Y %H:%M:%S') END AS received_at
    FROM export_fields
    WHERE feed = 'receipts' AND len(fields) = 6
)
SELECT * FROM typed WHERE reserved_at IS NOT NULL AND received_at IS NOT NULL
