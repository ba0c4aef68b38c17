WITH described AS (
    SELECT split, feature, count(*) AS cells, avg(x) AS mean_value,
        CASE WHEN stddev_pop(x) > 1e-9 * abs(avg(x)) THEN stddev_pop(x) ELSE 0 END AS deviation,
        min(x) AS min_value, max(x) AS max_value
    FROM (
        UNPIVOT (SELECT split, CAST(COLUMNS(* EXCLUDE (split, item_cnt_day)) AS DOUBLE) FROM feature_snapshot)
        ON COLUMNS(* EXCLUDE (split)) INTO NAME feature VALUE x
    )
    GROUP BY split, feature
)
SELECT described.*, (described.mean_value - train.mean_value) / nullif(train.deviation, 0) AS mean_shift
FROM described LEFT JOIN described AS train ON train.split = 'train' AND train.feature = described.feature
