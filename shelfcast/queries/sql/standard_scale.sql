WITH entries AS (
    SELECT * EXCLUDE (features), unnest(features) AS x, generate_subscripts(features, 1) AS place
    FROM feature_label_split
), scaling AS (
    SELECT place, avg(x) AS centre, CASE WHEN stddev_pop(x) > 1e-9 * abs(avg(x)) THEN stddev_pop(x) ELSE 1 END AS scale
    FROM entries WHERE split = 'train' GROUP BY place
)
SELECT split, date_block_num, warehouse_id, item_id, item_charac_id, label,
    list((x - centre) / scale ORDER BY place) AS features
FROM entries JOIN scaling USING (place)
GROUP BY ALL
