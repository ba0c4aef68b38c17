SELECT
    clean_orders.*,
    coalesce(item_price, 0) AS item_price,
    coalesce(fabricator_id, 0) AS fabricator_id,
    coalesce(item_category_id, 0) AS item_category_id
FROM clean_orders LEFT JOIN clean_catalog USING (item_id, item_charac_id)
