SELECT
    stage, column_name, count(*) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS deviation, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max_value
FROM history_values
GROUP BY ALL
