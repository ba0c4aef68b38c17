SELECT * EXCLUDE (filled)
FROM catalog_entries
QUALIFY row_number() OVER (
    PARTITION BY item_id, item_charac_id ORDER BY item_price DESC, fabricator_id DESC, item_category_id DESC
) = 1
