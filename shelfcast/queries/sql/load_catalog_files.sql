WITH typed AS (
    SELECT
        file_name, exported_at,
        TRY_CAST(regexp_extract(fields[1], '(?s)^..(-?\d{1,18}) *$', 1) AS BIGINT) AS item_id,
        TRY_CAST(regexp_extract(coalesce(fields[2], '0'), '^(-?\d{1,18})(\.0)?$', 1) AS BIGINT) AS item_charac_id,
        TRY_CAST(regexp_extract(coalesce(fields[3], '0'), '^(-?\d{1,18})(\.0)?$', 1) AS BIGINT) AS fabricator_id,
        TRY_CAST(regexp_extract(coalesce(fields[4], '0'), '^(-?\d{1,18})(\.0)?$', 1) AS BIGINT) AS item_category_id,
        TRY_CAST(regexp_extract(coalesce(fields[5], '0'), '^-?\d{1,18}(\.\d*)?$') AS DOUBLE) AS item_price
    FROM export_fields
    WHERE feed = 'catalog_changes' AND len(fields) = 7
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
