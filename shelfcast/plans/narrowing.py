"""Measure how downcasting the feature snapshot affects forecast accuracy."""

from dataclasses import replace

from pyspark.sql import DataFrame

from shelfcast.functions.metrics import mae, rmse
from shelfcast.models.ridge import RidgeModel
from shelfcast.names import CELL, QUANTITY, SKU_KEY, SPLIT, TRAIN, WAREHOUSE, WEEK
from shelfcast.operators.columns import aggregate
from shelfcast.operators.splits import filter_splits, require_non_empty_splits
from shelfcast.plans.features import Features, write_snapshot
from shelfcast.settings import ForecastSettings
from shelfcast.sources.tables import Tables


def measure_downcast_impact(
    tables: Tables, output: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Write a downcast snapshot under `output`, and compare ridge models fitted on it and on full-precision data.

    Returns one row per non-empty split. Both models are evaluated against the unrounded quantity, which
    for test is the actual demand. The gap columns measure the absolute difference between their predictions.
    """
    pipeline = Features(tables, replace(settings.features, narrow=True))
    snapshot = write_snapshot(pipeline, output)
    require_non_empty_splits(snapshot.version().partitions, TRAIN)

    def fit_and_predict(
        df: DataFrame, passthrough_columns: list[str], prediction_column: str
    ) -> DataFrame:
        model = RidgeModel.fit(
            filter_splits(df, TRAIN), pipeline.names, QUANTITY, settings.ridge_penalty
        )
        return model.predict(df, passthrough_columns, prediction_column)

    # Score each side before the join so that the predictions are shuffled instead of the features.
    full_precision_df = fit_and_predict(
        pipeline.modelled_cells(), [SPLIT, *CELL, QUANTITY], "full_pred"
    )
    downcast_df = fit_and_predict(snapshot.read(), CELL, "narrow_pred")
    agg_exprs = {
        "cells": "count(*)",
        "full_rmse": rmse(f"full_pred - {QUANTITY}"),
        "narrow_rmse": rmse(f"narrow_pred - {QUANTITY}"),
        "mean_gap": mae("full_pred - narrow_pred"),
        "max_gap": "max(abs(full_pred - narrow_pred))",
    }
    # Join key order matters: Spark sorts on a prefix of the first key and fetches full rows only to break ties.
    # Each item has few rows, stored together, while the number of rows per week grows with the catalogue.
    return aggregate(
        full_precision_df.join(downcast_df, [*SKU_KEY, WEEK, WAREHOUSE]),
        [SPLIT],
        agg_exprs,
    )
