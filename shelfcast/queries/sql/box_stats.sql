WITH boxes AS (
    SELECT stage, column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM history_values GROUP BY ALL
), marked AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM history_values JOIN boxes USING (stage, column_name)
)
SELECT
    stage, column_name, q1, q2, q3,
    least(min(x) FILTER (inside), q1) AS low_whisker,
    greatest(max(x) FILTER (inside), q3) AS high_whisker,
    count(*) FILTER (NOT inside) AS outliers,
    TRY_CAST(coalesce(nullif(trunc(min(x) - 0.1 * abs(min(x))), 0), -1) AS BIGINT) AS axis_min,
    TRY_CAST(coalesce(nullif(trunc(max(x) + 0.1 * abs(max(x))), 0), 1) AS BIGINT) AS axis_max
FROM marked
GROUP BY stage, column_name, q1, q2, q3
