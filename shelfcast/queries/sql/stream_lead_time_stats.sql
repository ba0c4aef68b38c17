SELECT
    warehouse_id, fabricator_id,
    count(*) AS receipts,
    quantile_cont(CAST(delivery AS DOUBLE), 0.5) AS percentile_50,
    quantile_cont(CAST(delivery AS DOUBLE), 0.9) AS percentile_90,
    max(delivery) AS max_days,
    min(delivery) AS min_days,
    avg(delivery) AS mean_days
FROM usable_receipts
GROUP BY ALL
