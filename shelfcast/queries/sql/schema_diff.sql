WITH history AS (
    UNPIVOT (SELECT CAST([min(COLUMNS(*)), max(COLUMNS(*))] AS DOUBLE[]) AS '\0' FROM training_features)
    ON COLUMNS(*) INTO NAME column_name VALUE bounds
), holdout AS (
    UNPIVOT (SELECT coalesce(list(CAST(COLUMNS(*) AS DOUBLE)), []) AS '\0' FROM holdout_features)
    ON COLUMNS(*) INTO NAME column_name VALUE seen
)
SELECT
    column_name,
    CASE WHEN seen IS NULL THEN 'history' WHEN bounds IS NULL THEN 'holdout' ELSE 'both' END AS found_in,
    CASE WHEN found_in = 'both' THEN bounds[1] END AS history_min,
    CASE WHEN found_in = 'both' THEN bounds[2] END AS history_max,
    CASE WHEN found_in = 'both' THEN len([x FOR x IN seen IF x < bounds[1] - 1e-6]) END AS below_range,
    CASE WHEN found_in = 'both' THEN len([x FOR x IN seen IF x > bounds[2] + 1e-6]) END AS above_range
FROM history FULL JOIN holdout USING (column_name)
