"""Exact percentiles in bounded memory, for a small number of arbitrarily large groups.

Spark's built-in `percentile` holds all distinct values of a group in the memory of one task. This
module pre-aggregates values into counts, which removes the skew caused by hot values. While too many
distinct values remain, those far from every target rank are merged into buckets. Merging preserves
ranks, so sorting the reduced table gives the same percentiles as sorting all rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfcast.operators.columns import aggregate, unpivot_columns
from shelfcast.session import materialize_and_observe

# Session config: the maximum number of distinct values to sort without bucketing them first.
MAX_SORTED_VALUES_KEY = "spark.shelfcast.sortedValues"
_DEFAULT_MAX_SORTED_VALUES = 1_000_000
# Buckets per power of two in each pass. The last pass leaves a few thousand doubles per bucket.
_RESOLUTIONS = (2**8, 2**24, 2**40)


class _Position(NamedTuple):
    """SQL for a percentile's position among `total` values: its bounding ranks and interpolation weight (`share`)."""

    lower: str
    upper: str
    share: str

    @classmethod
    def of(cls, fraction: float) -> "_Position":
        # Use integer arithmetic so that rounding errors cannot push a position past its exact rank.
        numerator, denominator = (
            Fraction(fraction).limit_denominator(100_000).as_integer_ratio()
        )
        scaled_rank = f"(total - 1) * {numerator}"
        return cls(
            f"{scaled_rank} DIV {denominator}",
            f"({scaled_rank} + {denominator - 1}) DIV {denominator}",
            f"{scaled_rank} % {denominator} / {denominator}",
        )


@dataclass(frozen=True)
class ValueCounts:
    """The `frequency` of each non-null `value`, grouped by low-cardinality `keys`."""

    rows: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = (),
        value: str = "value",
        frequency: str = "1",
    ) -> "ValueCounts":
        """Count occurrences of `value`, weighting each row by `frequency`. Both are SQL expressions."""
        values_df = df.selectExpr(
            *keys, f"CAST({value} AS DOUBLE) AS value", f"{frequency} AS frequency"
        )
        valid_df = values_df.where("value IS NOT NULL AND frequency > 0")
        counts_df, row_count = materialize_and_observe(
            aggregate(valid_df, [*keys, "value"], {"frequency": "sum(frequency)"})
        )
        return cls(counts_df, keys, row_count)

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
    ) -> "ValueCounts":
        """Count the values of several columns in one pass. `column_name` is appended to the grouping keys."""
        return cls.of(unpivot_columns(df, columns, keys), [*keys, "column_name"])

    def summary(self, fractions: Mapping[str, float]) -> DataFrame:
        """Return `value_count`, `mean_value` and a linearly interpolated percentile for each named fraction, per group."""
        positions = {
            name: _Position.of(fraction) for name, fraction in fractions.items()
        }
        max_sorted_values = int(
            self.rows.sparkSession.conf.get(
                MAX_SORTED_VALUES_KEY, str(_DEFAULT_MAX_SORTED_VALUES)
            )
        )
        counts_df = self.rows.selectExpr("*", "value * frequency AS amount")
        row_count = self.size
        for resolution in _RESOLUTIONS:
            if row_count > max_sorted_values:
                counts_df, row_count = materialize_and_observe(
                    self._merged(counts_df, list(positions.values()), resolution)
                )
        percentiles = {
            name: _interpolate_sql(position) for name, position in positions.items()
        }
        agg_exprs = {
            "value_count": "sum(frequency)",
            "mean_value": "sum(amount) / sum(frequency)",
            **percentiles,
        }
        return aggregate(self._ranked(counts_df), self.keys, agg_exprs)

    def _merged(
        self, counts_df: DataFrame, positions: Sequence[_Position], resolution: int
    ) -> DataFrame:
        """Collapse each bucket that contains no target rank into a single row."""
        # The offset makes the logarithm of the smallest double positive, so bucketing preserves sort order.
        bucket_expr = f"coalesce(signum(value) * floor((log2(abs(value)) + 1100) * {resolution}), 0) AS bucket"
        bucketed_df = counts_df.selectExpr("*", bucket_expr)
        bucket_keys = [*self.keys, "bucket"]
        agg_exprs = {
            "value": "min(value)",
            "frequency": "sum(frequency)",
            "amount": "sum(amount)",
        }
        bucket_totals_df = self._ranked(aggregate(bucketed_df, bucket_keys, agg_exprs))
        has_target_rank = " OR ".join(
            _contains_rank_sql(rank)
            for position in positions
            for rank in (position.lower, position.upper)
        )
        # Safe to broadcast: each group has at most two target buckets per position.
        unmerged_df = bucketed_df.join(
            broadcast(bucket_totals_df.where(has_target_rank)), bucket_keys, "left_semi"
        )
        return unmerged_df.select(*counts_df.columns).union(
            bucket_totals_df.where(f"NOT ({has_target_rank})").select(
                *counts_df.columns
            )
        )

    def _ranked(self, counts_df: DataFrame) -> DataFrame:
        window_spec = (
            f"PARTITION BY {', '.join(self.keys)} ORDER BY value"
            if self.keys
            else "ORDER BY value"
        )
        return counts_df.selectExpr(
            "*",
            f"sum(frequency) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - frequency AS below",
            f"sum(frequency) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total",
        )


def _contains_rank_sql(rank: str) -> str:
    return f"({rank} >= below AND {rank} < below + frequency)"


def _interpolate_sql(position: _Position) -> str:
    lower, upper = (
        f"max(value) FILTER (WHERE {_contains_rank_sql(rank)})"
        for rank in (position.lower, position.upper)
    )
    return f"{lower} + ({upper} - {lower}) * max({position.share})"
