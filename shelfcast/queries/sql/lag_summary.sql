-- One row for each lag column of the history, also for one that has no values.
WITH lag_columns AS (
    UNPIVOT (SELECT count(*) AS cells, count(COLUMNS('_lag_')) FROM lag_features)
    ON COLUMNS('_lag_') INTO NAME column_name VALUE value_count
), lag_values AS (
    UNPIVOT (SELECT COLUMNS('_lag_') FROM lag_features) ON COLUMNS(*) INTO NAME column_name VALUE x
)
SELECT column_name, value_count, cells - value_count AS null_count, avg(x) AS mean_value, median(x) AS median_value
FROM lag_columns LEFT JOIN lag_values USING (column_name)
GROUP BY ALL
