WITH typed AS (
    SELECT
        file_name,
        CASE WHEN regexp_full_match(fields[1], '\d\d?\.\d\d?\.(19|20)\d\d ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN try_strptime(fields[1], '%d.%m.%Y %H:%M:%S') END AS ordered_at,
        CAST(weekofyear(ordered_at) + 52 * (year(ordered_at) - 2018) AS INTEGER) AS date_block_num,
        TRY_CAST(regexp_extract(fields[4], '(?s)^..(-?\d{1,18}) *$', 1) AS BIGINT) AS warehouse_id,
        TRY_CAST(regexp_extract(fields[2], '(?s)^..(-?\d{1,18}) *$', 1) AS BIGINT) AS item_id,
        TRY_CAST(regexp_extract(fields[3], '^(-?\d{1,18})(\.0)?$', 1) AS BIGINT) AS item_charac_id,
        TRY_CAST(regexp_extract(fields[5], '^-?\d{1,18}(\.\d*)?$') AS DOUBLE) AS item_cnt_day,
        fields[6] AS item_name, fields[7] AS item_charac_name, fields[8] AS warehouse_name
    FROM export_fields
    WHERE feed = 'orders' AND len(fields) = 8
)
SELECT * FROM typed WHERE COLUMNS(* EXCLUDE (item_name, item_charac_name, warehouse_name)) IS NOT NULL
