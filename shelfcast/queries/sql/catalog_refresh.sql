WITH winners AS (
    SELECT item_id, item_charac_id, fabricator_id, item_category_id, item_price, exported_at
    FROM load_catalog_files
    QUALIFY row_number() OVER (
        PARTITION BY item_id, item_charac_id
        ORDER BY exported_at DESC, item_price DESC, fabricator_id DESC, item_category_id DESC
    ) = 1
)
SELECT winners.*, CASE
    WHEN listed.item_price IS NULL THEN 'inserted'
    WHEN listed.item_price = winners.item_price AND listed.fabricator_id = winners.fabricator_id
        AND listed.item_category_id = winners.item_category_id THEN 'kept'
    ELSE 'updated'
END AS change_kind
FROM winners LEFT JOIN clean_catalog AS listed USING (item_id, item_charac_id)
UNION ALL
SELECT *, NULL, 'kept' FROM clean_catalog ANTI JOIN winners USING (item_id, item_charac_id)
