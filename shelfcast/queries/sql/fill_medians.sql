SELECT column_name, value_count, null_count, coalesce(median_value, 0) AS median_value
FROM lag_summary
WHERE contains(column_name, 'item_price')
