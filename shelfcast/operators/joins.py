"""Skew-resistant joins between a large table and a lookup table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Session config: the maximum number of values (rows times columns) in a broadcast lookup table.
BROADCAST_THRESHOLD_CONF = "spark.shelfcast.broadcastValues"
_DEFAULT_BROADCAST_THRESHOLD = 4_000_000
# A key is hot if it holds at least this fraction of the rows, so there are at most 1,000 hot keys.
_HOT_KEY_FRACTION = 0.001
_MAX_SALTS = 2048

Sampler = Callable[[], DataFrame]


def can_broadcast(lookup_df: DataFrame, lookup_row_count: int) -> bool:
    threshold = int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_THRESHOLD_CONF, str(_DEFAULT_BROADCAST_THRESHOLD)
        )
    )
    return lookup_row_count * len(lookup_df.columns) <= threshold


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    lookup_row_count: int,
    how: str = "left",
    sampler: Sampler | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Left or inner join `df` to a lookup table, handling key skew in `df`.

    `lookup_row_count` is an upper bound on the lookup size, taken from an actual count. A small lookup is
    broadcast, so `df` is not shuffled. A large one is joined with the hot keys salted. Hot keys are
    detected in `df` itself, or in a cheaper sample returned by `sampler`. Set `from_files` only if
    `df` has not been shuffled, so that a retried task reads its rows in the same order.
    """
    if can_broadcast(lookup_df, lookup_row_count):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    key_hashes_df = (sampler() if sampler else df).select(
        xxhash64(*join_keys).alias("key_hash")
    )
    [[hot_key_hashes]] = key_hashes_df.freqItems(
        ["key_hash"], _HOT_KEY_FRACTION
    ).collect()
    salt_source = monotonically_increasing_id() if from_files else spark_partition_id()
    return _salted_join(
        df.withColumn("_salt", salt_source), lookup_df, join_keys, hot_key_hashes, how
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    hot_key_hashes: list[int],
    how: str,
) -> DataFrame:
    """Run a shuffle join that spreads each hot key across tasks and replicates only those keys' lookup rows.

    The salt comes from a row's position in the source files, or else its partition ID. Unlike a row hash
    it separates exact duplicates, and unlike a random number it is deterministic across task retries.
    """
    spark = df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_salts = when(
        xxhash64(*join_keys).isin(hot_key_hashes), min(num_tasks, _MAX_SALTS)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", col("_salt") % num_salts)
    replicated_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )
