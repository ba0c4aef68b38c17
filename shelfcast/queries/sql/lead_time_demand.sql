WITH latest AS (
    SELECT * FROM prediction_export WHERE model_name = 'stack' QUALIFY date_block_num = max(date_block_num) OVER ()
), routes AS (
    SELECT warehouse_id, coalesce(fabricator_id, 0) AS fabricator_id, date_block_num,
        count(*) AS skus, sum(greatest(item_cnt_week, 0)) AS weekly_forecast
    FROM latest LEFT JOIN clean_catalog USING (item_id, item_charac_id)
    GROUP BY ALL
), timed AS (
    SELECT routes.*, coalesce(planned_days, (SELECT avg(delivery) FROM delivery_entries), 0) AS delivery
    FROM routes LEFT JOIN planned_routes USING (warehouse_id, fabricator_id)
)
SELECT *, CASE WHEN delivery < 0 THEN 0 ELSE weekly_forecast * delivery / 7 END AS lead_time_demand FROM timed
