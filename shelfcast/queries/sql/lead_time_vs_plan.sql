SELECT
    warehouse_id, fabricator_id, planned_days, count(delivery) AS receipts, avg(delivery) AS mean_days,
    CASE WHEN planned_days IS NOT NULL THEN count(*) FILTER (delivery > planned_days) END AS late_receipts
FROM (SELECT * FROM usable_receipts FULL JOIN planned_routes USING (warehouse_id, fabricator_id))
GROUP BY warehouse_id, fabricator_id, planned_days
