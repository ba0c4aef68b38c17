"""Lag features at exact week offsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.names import WEEK, lag_name


def with_lags(
    df: DataFrame,
    series_keys: Sequence[str],
    columns: Sequence[str],
    lags: Sequence[int],
) -> DataFrame:
    """Add `<column>_lag_<k>` columns to a table with one row per series and week.

    Series can skip weeks, so lags use a range frame on the week number rather than a row offset.
    A lag is null if the series has no row in that week. All lags share one window, whose partitions
    hold at most one row per calendar week.
    """
    window_spec = f"PARTITION BY {', '.join(series_keys)} ORDER BY {WEEK}"
    frames = {
        lag: f"({window_spec} RANGE BETWEEN {lag} PRECEDING AND {lag} PRECEDING)"
        for lag in lags
    }
    lag_exprs = [
        f"first({name}) OVER {frames[lag]} AS {lag_name(name, lag)}"
        for lag in lags
        for name in columns
    ]
    return df.selectExpr("*", *lag_exprs)
