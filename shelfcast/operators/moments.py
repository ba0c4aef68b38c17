"""Sufficient statistics for linear models: counts, ranges, means and scatter matrices over many columns.

Their size depends only on the number of columns, and they can be merged across sets of rows. A single
pass over the data therefore serves any number of penalties, periods or groups, and only summaries are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.matrices import array_sql, to_matrix, register_pickle_by_value

_RECORD_SCHEMA = "count bigint, width int, moments binary"
# A group's per-partition summaries are merged into at most this many records.
_MERGE_PARTITIONS = 256
# A task flushes its summaries once it holds this many groups.
_GROUPS_PER_TASK = 1024
# A standard deviation of at most this fraction of the mean is treated as zero.
_CONSTANT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Moments:
    """Mergeable column statistics. `scatter` sums mean-centered products, which is numerically stable for large IDs."""

    count: int = 0
    mean: np.ndarray | None = None
    least: np.ndarray | None = None
    greatest: np.ndarray | None = None
    scatter: np.ndarray | None = None

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        mean = matrix.mean(axis=0)
        centered = matrix - mean
        return cls(
            len(matrix),
            mean,
            matrix.min(axis=0),
            matrix.max(axis=0),
            centered.T @ centered,
        )

    @classmethod
    def from_records(cls, records: Iterable[Mapping[str, Any]]) -> "Moments":
        total = cls()
        for record in records:
            values = np.frombuffer(record["moments"]).reshape(-1, record["width"])
            total += cls(record["count"], *values[:3], values[3:])
        return total

    def record(self) -> dict[str, Any]:
        values = np.vstack([self.mean, self.least, self.greatest, self.scatter])
        return {
            "count": self.count,
            "width": len(self.mean),
            "moments": values.tobytes(),
        }

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviation of each column, or 0 if the column is constant up to rounding error."""
        std = np.sqrt(np.diag(self.scatter) / self.count)
        return np.where(std <= _CONSTANT_TOLERANCE * np.abs(self.mean), 0.0, std)

    def __add__(self, other: "Moments") -> "Moments":
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            np.minimum(self.least, other.least),
            np.maximum(self.greatest, other.greatest),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count),
        )


def compute_partial_moments(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute a bounded number of partial moment records per group. Combine them with `Moments.from_records`."""
    df = df.selectExpr(*keys, f"{array_sql(columns)} AS columns")
    schema = _record_schema(df, keys)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments_by_key = defaultdict(Moments)
        for batch in batches:
            matrix = to_matrix(batch["columns"], len(columns))
            for key, row_indices in _row_indices_by_key(batch, keys):
                moments_by_key[key] += Moments.of(matrix[row_indices])
            if len(moments_by_key) >= _GROUPS_PER_TASK:
                yield from _to_arrow_table(moments_by_key, schema).to_batches()
                moments_by_key.clear()
        yield from _to_arrow_table(moments_by_key, schema).to_batches()

    return merge_partial_moments(df.mapInArrow(summarize_partition, schema), keys)


def merge_partial_moments(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge any number of partial moment records into a bounded number per group."""
    schema = _record_schema(partials_df, keys)

    def merge_group(table: pa.Table) -> pa.Table:
        return _to_arrow_table(
            {
                tuple(table[key][0].as_py() for key in keys): Moments.from_records(
                    table.to_pylist()
                )
            },
            schema,
        )

    bucketed_df = partials_df.selectExpr(
        "*", f"spark_partition_id() % {_MERGE_PARTITIONS} AS part"
    )
    return bucketed_df.groupBy(*keys, "part").applyInArrow(merge_group, schema)


def collect_total_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    return Moments.from_records(compute_partial_moments(df, columns, []).collect())


def collect_moments_by_key(
    df: DataFrame, columns: Sequence[str], key: str
) -> Mapping[Any, Moments]:
    """Collect moments per value of a low-cardinality `key`, such as the split. Absent values map to empty moments."""
    return merge_moments_by_key(
        compute_partial_moments(df, columns, [key]).collect(), key
    )


def merge_moments_by_key(
    records: Iterable[Mapping[str, Any]], key: str
) -> Mapping[Any, Moments]:
    moments_by_key = defaultdict(Moments)
    for record in records:
        moments_by_key[record[key]] += Moments.from_records([record])
    return moments_by_key


def _record_schema(df: DataFrame, keys: Sequence[str]) -> StructType:
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(_RECORD_SCHEMA)]
    )


def _to_arrow_table(
    moments_by_key: Mapping[tuple, Moments], schema: StructType
) -> pa.Table:
    records = [
        dict(zip(schema.names, key, strict=False)) | moments.record()
        for key, moments in moments_by_key.items()
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _row_indices_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray | slice]]:
    if not keys:
        yield (), slice(None)
        return
    indexed_keys = pa.table(
        {key: batch[key] for key in keys} | {"place": np.arange(batch.num_rows)}
    )
    groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
        [("place", "list")]
    )
    for key, row_indices in zip(groups.select(keys).to_pylist(), groups["place_list"]):
        yield tuple(key.values()), row_indices.values.to_numpy()


register_pickle_by_value(__name__)
