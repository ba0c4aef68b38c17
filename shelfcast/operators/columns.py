"""Helpers for aggregating DataFrames and reshaping their columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct

from shelfcast.functions.expressions import stack_sql
from shelfcast.names import PACKED_SKU, SKU_KEY


def aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and compute one column for each named SQL aggregate expression."""
    return df.groupBy(*keys).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
    )


def with_expressions(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using named SQL expressions."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but blocks predicate pushdown. Use for expensive expressions that are filtered on later.

    Spark inlines a projected expression into every filter it pushes down, which would parse a
    timestamp three or four times. A single-row generator acts as a barrier to those filters.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *other_cols,
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def rename_non_key_columns(
    df: DataFrame, keys: Sequence[str], prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Add a prefix and a suffix to the name of every non-key column."""
    return df.toDF(
        *[name if name in keys else f"{prefix}{name}{suffix}" for name in df.columns]
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into `column_name` and `value` rows, so that a single aggregation covers them all."""
    pairs = [f"'{name}', CAST({name} AS DOUBLE)" for name in columns]
    return df.selectExpr(*keep, stack_sql(pairs, "column_name", "value"))


def pack_sku(df: DataFrame) -> DataFrame:
    """Replace the item and variant columns with one struct, which compares and sorts by item, then variant."""
    return df.select(
        struct(*SKU_KEY).alias(PACKED_SKU),
        *[name for name in df.columns if name not in SKU_KEY],
    )


def unpack_sku(df: DataFrame) -> DataFrame:
    return df.select(
        f"{PACKED_SKU}.*", *[name for name in df.columns if name != PACKED_SKU]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def diff_columns(left: DataFrame, right: DataFrame) -> tuple[list[str], list[str]]:
    """Return the columns found only in `left` and those found only in `right`."""
    common_cols = set(left.columns) & set(right.columns)
    return [name for name in left.columns if name not in common_cols], [
        name for name in right.columns if name not in common_cols
    ]
