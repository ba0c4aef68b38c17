-- One row for each numeric value of the history, before and after trimming.
UNPIVOT (
    SELECT 'raw' AS stage, CAST(COLUMNS(* EXCLUDE (ordered_at, item_id, item_charac_id)) AS DOUBLE) FROM history_lines
    UNION ALL
    SELECT 'trimmed', CAST(COLUMNS(* EXCLUDE (ordered_at, item_id, item_charac_id)) AS DOUBLE) FROM outlier_filter_fixed
) ON COLUMNS(* EXCLUDE (stage)) INTO NAME column_name VALUE x
