SELECT * FROM (
    SELECT 'item_catalog', item_id, item_charac_id,
        count(*), count(DISTINCT (fabricator_id, item_category_id, item_price))
    FROM catalog_entries GROUP BY item_id, item_charac_id
    UNION ALL
    SELECT 'delivery_times', warehouse_id, fabricator_id, count(*), count(DISTINCT delivery)
    FROM delivery_entries GROUP BY warehouse_id, fabricator_id
) AS counted (table_name, code_number, second_id, row_count, versions)
WHERE row_count > 1
