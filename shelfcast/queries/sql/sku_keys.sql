SELECT
    item_number AS item_id,
    item_charac_id,
    count(*) AS order_lines,
    count(DISTINCT parsed_orders.item_id) AS spellings,
    min(parsed_orders.item_id) AS first_spelling
FROM parsed_orders
WHERE bad_column IS NULL
GROUP BY item_number, item_charac_id
