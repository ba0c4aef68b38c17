SELECT warehouse_id, fabricator_id, avg(delivery) AS planned_days FROM delivery_entries GROUP BY ALL
