"""Tests for the random forest and boosted tree models on data with a known signal."""

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx
from shelfcast.queries import forecasts
from shelfcast.settings import ForestSettings
from tests.support import rmse, run_sql

FEATURES = ["step", "slope", "noise", "flat"]
# Small blocks force histogram-based splits at the upper levels and keep the group of identical rows too large for one task.
FOREST_SETTINGS = ForestSettings(
    trees=21, max_depth=8, features_per_split=2, block_rows=400
)


def make_synthetic_data(spark, start, end):
    """Generate rows whose label is a step function plus a linear term plus noise. A third have identical features."""
    uniform_expr = "if(id % 3 = 0, 0.5D, pmod(xxhash64(id, {}), 1000) / 1000)".format
    features_df = spark.range(start, end).selectExpr(
        "id",
        *[f"{uniform_expr(seed)} AS {name}" for seed, name in enumerate(FEATURES[:3])],
        "-1e15 AS flat",
    )
    return features_df.selectExpr(
        "*", "if(step > 0.7, 10, 0) + 3 * slope + pmod(hash(id), 100) / 100 AS y"
    )


def test_forest_importance_ranks_quantity_lags_first(spark, sample_folder):
    ranked = (
        forecasts.forest_importance(spark, sample_folder)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert (
        ranked.importance_rank.tolist() == list(range(1, 58))
        and ranked.importance.is_monotonic_decreasing
    )
    assert "item_cnt" in ranked.feature.iloc[0]


def test_split_counts_are_consistent_with_leaf_count(spark, awkward_folder):
    counts = forecasts.split_count_importance(spark, awkward_folder).toPandas()
    assert len(counts) == 57 and set(counts.leaf_count) == {
        counts.split_count.sum() + 10
    }


def test_each_boosting_round_reduces_train_rmse(spark, sample_folder):
    curve = forecasts.boosting_curve(spark, sample_folder).toPandas()
    labels_by_split = dict(
        list(
            run_sql("feature_snapshot", sample_folder)
            .to_pandas()
            .groupby("split")
            .item_cnt_day
        )
    )
    baseline_rmse = [
        rmse(labels_by_split[split] - labels_by_split["train"].mean())
        for split in ("train", "validation")
    ]
    assert [curve.train_rmse[0], curve.val_rmse[0]] == approx(baseline_rmse)
    assert (
        curve.boost_round.tolist() == list(range(11))
        and curve.train_rmse.is_monotonic_decreasing
    )
    assert curve.index[curve.is_best].tolist() == [curve.val_rmse.idxmin()]
