SELECT
    segment, segment_id, count(*) AS receipts,
    quantile_cont(CAST(delivery AS DOUBLE), 0.5) AS percentile_50,
    quantile_cont(CAST(delivery AS DOUBLE), 0.9) AS percentile_90
FROM (
    SELECT 'fabricator' AS segment, fabricator_id AS segment_id, delivery FROM usable_receipts
    UNION ALL SELECT 'warehouse', warehouse_id, delivery FROM usable_receipts
    UNION ALL SELECT 'all', 0, delivery FROM usable_receipts
)
GROUP BY ALL
