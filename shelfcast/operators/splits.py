"""Time-based train/validation/test splits of the panel, and feature assembly for the models."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from shelfcast.errors import EmptySplitError, InputError
from shelfcast.functions.matrices import array_sql
from shelfcast.names import (
    CELL,
    ENCODING_COLUMNS,
    PRICE,
    QUANTITY,
    SPLIT,
    TEST,
    TRAIN,
    VALIDATION,
    WEEK,
)
from shelfcast.operators.columns import aggregate, diff_columns
from shelfcast.settings import Weeks


def week_range_condition(weeks: Iterable[int | str]) -> str:
    """Return a SQL predicate that matches rows in any of the given weeks."""
    return f"{WEEK} IN ({', '.join(map(str, weeks))})"


def assign_split(rows: DataFrame, weeks: Weeks) -> DataFrame:
    """Add a `split` column: 'stale' (before the train weeks), 'train', 'validation', 'test' (holdout week) or 'unused'."""
    split_expr = f"""CASE
        WHEN {WEEK} < {weeks.first_train} THEN 'stale'
        WHEN {WEEK} <= {weeks.last_train} THEN '{TRAIN}'
        WHEN {WEEK} <= {weeks.last_labelled} THEN '{VALIDATION}'
        WHEN {WEEK} = {weeks.holdout} THEN '{TEST}'
        ELSE 'unused' END"""
    return rows.selectExpr("*", f"{split_expr} AS {SPLIT}")


def filter_splits(rows: DataFrame, *splits: str) -> DataFrame:
    return rows.where(col(SPLIT).isin(*splits))


def summarize_labels(
    rows: DataFrame, extra_aggs: Mapping[str, str] | None = None
) -> dict[str, Row]:
    """Return the row count (`cells`), label `mean` and `deviation`, and any `extra_aggs` for train and validation.

    Empty splits are omitted.
    """
    label_aggs = {
        "cells": "count(*)",
        "mean": f"avg({QUANTITY})",
        "deviation": f"stddev_pop({QUANTITY})",
    }
    summary_df = aggregate(
        filter_splits(rows, TRAIN, VALIDATION),
        [SPLIT],
        {**label_aggs, **(extra_aggs or {})},
    )
    return {row[SPLIT]: row for row in summary_df.collect()}


def require_non_empty_splits(
    non_empty_splits: Collection[str], *required_splits: str
) -> None:
    """Raise `EmptySplitError` if any required split is missing from `non_empty_splits`."""
    for split in required_splits:
        if split not in non_empty_splits:
            raise EmptySplitError(f"the {split} split has no rows")


def drop_leaks(rows: DataFrame) -> DataFrame:
    """Drop the current week's price and encodings, which derive from the orders being forecast and would leak the label."""
    return rows.drop(PRICE, *ENCODING_COLUMNS)


def require_same_features(train_df: DataFrame, test_df: DataFrame) -> None:
    """Raise `InputError` unless the train and test columns differ only by the label."""
    train_only_columns, test_only_columns = diff_columns(train_df, test_df)
    if train_only_columns != [QUANTITY] or test_only_columns:
        raise InputError(
            f"train and test must differ by the label alone, not by {train_only_columns + test_only_columns}"
        )


def assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the split, panel key, `label` and a `features` array built from column names or SQL expressions."""
    return rows.selectExpr(
        SPLIT, *CELL, f"{QUANTITY} AS label", f"{array_sql(features)} AS features"
    )
