"""Row numbering, previews and sampling that avoid moving the whole table into a single partition."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, row_number, xxhash64

from shelfcast.operators.columns import aggregate
from shelfcast.session import materialize, create_small_df

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33
_SAMPLE_BUCKETS = 2**14


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Globally sort a file-backed table and number its rows from 1.

    Each range partition numbers its own rows and is then offset by the sizes of the preceding
    partitions. Ties are broken by position in the source files, which is stable across task
    retries. This also spreads large runs of duplicates over several partitions.
    """
    # Set the partition count explicitly, or Spark would coalesce partitions of duplicates, which compress to almost nothing.
    num_partitions = max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    indexed_df = df.selectExpr("*", "monotonically_increasing_id() AS _source")
    partitioned_df = indexed_df.repartitionByRange(num_partitions, *order_by, "_source")
    position_exprs = [
        "spark_partition_id() AS _range",
        f"monotonically_increasing_id() % {_ROWS_PER_PARTITION} AS _place",
    ]
    sorted_df = materialize(
        partitioned_df.sortWithinPartitions(*order_by).selectExpr(
            *df.columns, *position_exprs
        )
    )
    # Collects only one row per partition.
    partition_sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=1), strict=False
    )
    offsets_df = create_small_df(df.sparkSession, offsets, "_range int, _start bigint")
    return sorted_df.join(broadcast(offsets_df), "_range").selectExpr(
        f"_start + _place AS {output_column}", *df.columns
    )


def get_top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_column: str
) -> DataFrame:
    """Return the top `n` rows, numbered from 1. Each task keeps only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias(output_column), "*")
    )


def get_head_and_tail(
    df: DataFrame, order_by: Sequence[str], head_size: int = 10, tail_size: int = 5
) -> DataFrame:
    """Return the first and last rows, labeled with their end (`list_end`) and their rank from that end (`place`)."""
    head_df = get_top_n_rows(df, order_by, head_size, "place")
    tail_df = get_top_n_rows(df, [desc(name) for name in order_by], tail_size, "place")
    return head_df.selectExpr("'head' AS list_end", "*").union(
        tail_df.selectExpr("'tail' AS list_end", "*")
    )


def sample(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample exactly `sample_size` rows without replacement. For a given seed, the result is independent of data layout.

    Rows are ordered by hash bucket and counted per bucket. Positions in that order are sampled, and only
    the few buckets that contain them are ranked. Duplicate rows are counted and each takes its own position.
    """
    bucketed_df = df.withColumn(
        "_bucket", pmod(xxhash64(*df.columns), lit(_SAMPLE_BUCKETS))
    )
    bucket_sizes = dict(sorted(bucketed_df.groupBy("_bucket").count().collect()))
    buckets = list(bucket_sizes)
    offsets = list(accumulate(bucket_sizes.values(), initial=0))
    positions = Random(str(seed)).sample(
        range(offsets[-1]), min(sample_size, offsets[-1])
    )
    bucket_indices = [bisect_right(offsets, position) - 1 for position in positions]
    draws = [
        (draw, buckets[index], position - offsets[index])
        for draw, (index, position) in enumerate(
            zip(bucket_indices, positions), start=1
        )
    ]

    candidates_df = bucketed_df.where(
        col("_bucket").isin([bucket for _, bucket, _ in draws])
    )
    running_count_expr = f"sum(_copies) OVER (PARTITION BY _bucket ORDER BY {', '.join(df.columns)}) AS _through"
    ranked_df = aggregate(
        candidates_df, candidates_df.columns, {"_copies": "count(*)"}
    ).selectExpr("*", running_count_expr)
    draws_df = create_small_df(
        df.sparkSession, draws, "draw int, _bucket long, _place long"
    )
    joined_df = ranked_df.join(broadcast(draws_df), "_bucket")
    return joined_df.where("_place >= _through - _copies AND _place < _through").select(
        "draw", *df.columns
    )
