"""The common model interface and shared helpers."""

from collections.abc import Iterable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import create_small_df
from shelfcast.sources.schemas import Schema


class Model(Protocol):
    features: Sequence[str]

    def predict(self, df: DataFrame, keep: Sequence[str], output: str) -> DataFrame:
        """Return the `keep` columns and the prediction as `output` for every row. Raises if a feature is missing."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write everything needed for inference to a new directory."""


def rank_features(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: Schema,
    rank_by: str = "importance",
) -> DataFrame:
    """Return one row per feature with its `importance_rank`, where 1 is the highest `rank_by`. Ties are broken by name."""
    sort_index = list(schema).index(rank_by)
    sorted_rows = sorted(rows, key=lambda row: (-row[sort_index], row[0]))
    ranked_rows = [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    return create_small_df(spark, ranked_rows, {**schema, "importance_rank": "int"})
