SELECT
    file_name,
    count(ordered_at) AS accepted,
    data_lines - accepted AS quarantined,
    coalesce(sum(item_cnt_day), 0) AS quantity,
    min(date_block_num) AS first_week,
    max(date_block_num) AS last_week
FROM (SELECT file_name, count(*) AS data_lines FROM export_fields WHERE feed = 'orders' GROUP BY ALL)
LEFT JOIN load_order_files USING (file_name)
GROUP BY file_name, data_lines
