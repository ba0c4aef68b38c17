"""Bounded samples and running totals over a deterministic, hash-based row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, xxhash64

_ROWS_PER_SLICE = 250_000
_MIN_SLICES = 255


def bounded_sample(df: DataFrame, row_count: int, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` of the `row_count` rows: those with the lowest hashes, in hash order, regardless of partitioning."""
    row_hash = xxhash64(*df.columns)
    candidates_df = df.where(
        row_hash / 2.0**64 + 0.5 <= (1.2 * max_rows + 100) / max(row_count, 1)
    )
    return candidates_df.orderBy(row_hash).limit(max_rows)


def with_exclusive_running_total(
    df: DataFrame,
    row_count: int,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add a `before` column with the sum of `amount` over the preceding rows of the group. Group keys must not be null.

    The first of `order_cols` must be a 64-bit hash. Its leading bits split each group into slices.
    Slice totals provide the offsets, and each slice is then summed independently, so no task has to
    process an entire group.
    """
    slice_bits = max(row_count // _ROWS_PER_SLICE, _MIN_SLICES).bit_length()
    sliced_df = df.withColumn("slice", shiftright(order_cols[0], 64 - slice_bits))
    slice_keys = [*group_cols, "slice"]
    totals_df = sliced_df.groupBy(slice_keys).agg(F.sum(amount).alias("total"))
    offsets_df = totals_df.select(
        *slice_keys,
        _exclusive_running_sum(col("total"), group_cols, ["slice"]).alias("before"),
    )
    running_total = col("before") + _exclusive_running_sum(
        amount, slice_keys, order_cols
    )
    return (
        sliced_df.join(offsets_df, slice_keys)
        .withColumn("before", running_total)
        .drop("slice")
    )


def _exclusive_running_sum(
    amount: Column, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(running_window) - amount
