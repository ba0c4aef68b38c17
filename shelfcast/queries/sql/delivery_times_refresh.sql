SELECT
    warehouse_id, fabricator_id, coalesce(measured, planned_days) AS delivery, planned_days AS old_delivery,
    CASE WHEN planned_days IS NULL THEN 'inserted' WHEN measured IS NULL THEN 'kept' ELSE 'updated' END AS change_kind
FROM planned_routes FULL JOIN (
    SELECT warehouse_id, fabricator_id, median(CAST(delivery AS DOUBLE)) AS measured
    FROM usable_receipts
    WHERE year(received_at) = 2020 AND month(received_at) BETWEEN 2 AND 4
    GROUP BY ALL
) USING (warehouse_id, fabricator_id)
