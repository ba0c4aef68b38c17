"""Skew-tolerant joining of group aggregates back onto their rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from shelfcast.session import materialize


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row. `df` is read twice, and its keys must be non-null.

    A window function would process an entire group in one task. So would a direct join with the
    aggregation, because adaptive query execution only splits a skewed join when both sides are
    shuffled for that join. The aggregates are therefore materialized first.
    """
    return df.join(
        materialize(df.groupBy(*keys).agg(*aggregates)).hint("merge"), list(keys)
    )
