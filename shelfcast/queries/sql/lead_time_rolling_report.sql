SELECT
    warehouse_id, fabricator_id, report_month,
    count(*) AS receipts,
    quantile_cont(CAST(delivery AS DOUBLE), 0.5) AS percentile_50,
    quantile_cont(CAST(delivery AS DOUBLE), 0.9) AS percentile_90,
    max(delivery) AS max_days,
    min(delivery) AS min_days,
    avg(delivery) AS mean_days
FROM (
    SELECT DISTINCT warehouse_id, fabricator_id, CAST(date_trunc('month', received_at) AS DATE) AS report_month
    FROM usable_receipts
)
JOIN usable_receipts USING (warehouse_id, fabricator_id)
WHERE received_at >= report_month - INTERVAL 2 MONTH AND received_at < report_month + INTERVAL 1 MONTH
GROUP BY ALL
