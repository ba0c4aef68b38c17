SELECT
    fabricator_name, fabricator_id, warehouse_name, warehouse_id,
    count(*) AS receipts,
    quantile_cont(CAST(delivery AS DOUBLE), 0.5) AS percentile_50,
    quantile_cont(CAST(delivery AS DOUBLE), 0.9) AS percentile_90,
    max(delivery) AS max_days,
    min(delivery) AS min_days,
    avg(delivery) AS mean_days
FROM receipt_lead_times
WHERE year(received_at) = 2020 AND month(received_at) BETWEEN 2 AND 4 AND COLUMNS('_(name|id)$') IS NOT NULL
GROUP BY ALL
