"""Check the ridge queries against a NumPy least-squares reference fitted on the full table."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from shelfcast.errors import EmptySplitError, InputError
from shelfcast.models.ridge import RidgeModel
from shelfcast.names import CELL, SERIES_KEY, feature_names, lag_names
from shelfcast.queries import accuracy, forecasts
from shelfcast.settings import LAGS
from tests.support import ReferenceRidge, rmse, run_sql

FEATURES = feature_names(LAGS)
LABEL = "item_cnt_day"


@pytest.fixture(scope="module")
def snapshot(awkward_folder):
    return run_sql("feature_snapshot", awkward_folder).to_pandas().sort_values(CELL)


@pytest.fixture(scope="module")
def train(snapshot):
    return snapshot.query("split == 'train'")


@pytest.fixture(scope="module")
def held_out(snapshot):
    return snapshot.query("split == 'validation'")


@pytest.fixture(scope="module")
def exact(train):
    return ReferenceRidge(train, FEATURES)


def collect_by_first_column(df):
    return {key: values for key, *values in df.collect()}


def test_forecast(spark, awkward_folder, snapshot, exact):
    actual = (
        forecasts.ridge_forecast(spark, awkward_folder).toPandas().sort_values(CELL)
    )
    assert (
        actual[["split", *CELL]].values.tolist()
        == snapshot[["split", *CELL]].values.tolist()
    )
    assert actual.item_cnt_week.values == approx(exact.predict(snapshot), abs=1e-8)


def test_importance(spark, awkward_folder, exact):
    actual = (
        forecasts.ridge_importance(spark, awkward_folder)
        .toPandas()
        .set_index("feature")
    )
    assert actual.weight[FEATURES].values == approx(exact.weights, abs=1e-8)
    assert actual.sort_values("importance_rank").importance.tolist() == sorted(
        actual.weight.abs(), reverse=True
    )


def test_penalty_search(spark, awkward_folder, train, held_out):
    actual = forecasts.ridge_penalty_search(spark, awkward_folder).toPandas()
    assert actual.penalty.tolist() == [10**power for power in range(7)]
    for row in actual.itertuples():
        model = ReferenceRidge(train, FEATURES, penalty=row.penalty)
        expected = (
            model.rmse(train),
            model.rmse(held_out),
            np.linalg.norm(model.weights),
        )
        assert (row.train_rmse, row.val_rmse, row.weight_norm) == approx(expected)
    within_tolerance = actual.val_rmse <= 1.0001 * actual.val_rmse.min()
    assert actual.penalty[actual.is_best].tolist() == [
        actual.penalty[within_tolerance].max()
    ]


def test_rolling_backtest(spark, awkward_folder, snapshot):
    actual = collect_by_first_column(
        forecasts.ridge_rolling_backtest(spark, awkward_folder)
    )
    assert sorted(actual) == list(range(110, 135, 4))
    for origin, metrics in actual.items():
        train_fold = snapshot.query("date_block_num <= @origin")
        test_fold = snapshot.query("0 < date_block_num - @origin <= 4")
        errors = (
            ReferenceRidge(train_fold, FEATURES).predict(test_fold) - test_fold[LABEL]
        )
        naive_rmse = rmse(test_fold.item_cnt_day_lag_1 - test_fold[LABEL])
        assert metrics == approx(
            [
                len(train_fold),
                len(test_fold),
                rmse(errors),
                errors.abs().mean(),
                naive_rmse,
            ]
        )


def test_per_category_models(spark, awkward_folder, train, held_out, exact):
    actual = collect_by_first_column(
        forecasts.ridge_per_category(spark, awkward_folder)
    )
    assert set(actual) == set(train.item_category_id)
    for category, category_train in train.groupby("item_category_id"):
        model = ReferenceRidge(category_train, FEATURES)
        category_val = held_out[held_out.item_category_id == category]
        assert actual[category] == approx(
            [
                len(category_train),
                len(category_val),
                model.rmse(category_train),
                model.rmse(category_val),
                exact.rmse(category_val),
            ]
        )


def test_recursive_forecast(spark, awkward_folder, train):
    lag_columns = lag_names(LAGS, [LABEL])
    model = ReferenceRidge(train, lag_columns)
    quantity_by_cell = (
        run_sql("weekly_panel", awkward_folder)
        .to_pandas()
        .set_index(CELL)[LABEL]
        .to_dict()
    )
    active_series = [cell[1:] for cell in quantity_by_cell if cell[0] == 142]
    expected = {}
    for week in range(143, 147):
        lag_values = [
            [quantity_by_cell.get((week - lag, *series), 0) for lag in LAGS]
            for series in active_series
        ]
        lag_features = pd.DataFrame(lag_values, columns=lag_columns)
        for series, prediction in zip(active_series, model.predict(lag_features)):
            quantity_by_cell[week, *series] = expected[week, *series, week - 142] = (
                prediction
            )
    actual = {
        row[:-1]: row[-1]
        for row in forecasts.recursive_forecast(spark, awkward_folder).collect()
    }
    assert expected and actual == approx(expected)


def test_saved_model_scores_next_week(spark, awkward_folder, exact):
    panel = run_sql("attach_encodings", awkward_folder).to_pandas()
    next_week = (
        panel.query("date_block_num == 142")
        .assign(date_block_num=143)
        .sort_values(CELL)
    )
    for lag in LAGS:
        lag_features = (
            panel[panel.date_block_num == 143 - lag]
            .set_index(SERIES_KEY)
            .add_suffix(f"_lag_{lag}")
        )
        next_week = next_week.join(lag_features, on=SERIES_KEY)
    next_week = next_week.fillna(
        next_week.filter(like="item_price_lag").median()
    ).fillna(0)
    actual = (
        forecasts.saved_model_scoring(spark, awkward_folder)
        .toPandas()
        .sort_values(CELL)
    )
    assert actual[CELL].values.tolist() == next_week[CELL].values.tolist()
    assert actual.item_cnt_week.values == approx(exact.predict(next_week), abs=1e-8)


def test_stacking_weights_for_issued_forecasts(spark, awkward_folder, empty_folder):
    prediction_columns = ["ridge_pred", "boosted_pred", "forest_pred"]
    aligned = (
        run_sql("align_predictions", awkward_folder)
        .to_pandas()
        .dropna(subset=prediction_columns)
    )
    importance = (
        accuracy.stack_importance(spark, awkward_folder)
        .toPandas()
        .set_index("model_name")
    )
    assert importance.weight[["ridge", "boosted", "forest"]].values == approx(
        ReferenceRidge(aligned, prediction_columns, "actual").weights
    )
    assert (
        importance[["intercept", "cells"]].values.tolist()
        == [approx([aligned.actual.mean(), len(aligned)])] * 3
    )
    assert accuracy.stack_importance(spark, empty_folder).isEmpty()


def test_fit_is_numerically_stable_with_large_ids_and_constant_features(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr(
        "1e12 + id AS big", "0.1D + id % 2 * 1e-17 AS flat", "2D * id AS y"
    )
    model = RidgeModel.fit(df, ["big", "flat"], "y")
    assert model.weights == approx(
        [2 * np.arange(5000).std() * 5000 / 5001, 0], rel=1e-7
    )
    with pytest.raises(InputError, match="lacks the columns flat"):
        model.predict(df.drop("flat"), [], "forecast")
    with pytest.raises(EmptySplitError):
        RidgeModel.fit(df.where("y < 0"), ["big"], "y")
