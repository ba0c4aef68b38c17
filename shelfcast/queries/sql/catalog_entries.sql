SELECT * FROM (
    SELECT
        TRY_CAST(regexp_extract(item_id, '(?s)^..(-?\d{1,18}) *$', 1) AS BIGINT) AS item_id,
        coalesce(item_charac_id, 0) AS item_charac_id,
        coalesce(fabricator_id, 0) AS fabricator_id,
        coalesce(item_category_id, 0) AS item_category_id,
        CASE WHEN isfinite(item_price) THEN item_price ELSE 0 END AS item_price,
        4 - list_count([item_charac_id, fabricator_id, item_category_id, if(isfinite(item_price), 1, NULL)]) AS filled
    FROM item_catalog
)
WHERE item_id IS NOT NULL
