"""Tests for downcasting the feature snapshot and its impact on forecast accuracy."""

import re

import pandas as pd
import pytest
from pytest import approx

from shelfcast.errors import EmptySplitError
from shelfcast.names import CELL, feature_names
from shelfcast.operators.narrowing import downcast_columns
from shelfcast.plans.features import Features, get_snapshot_table
from shelfcast.queries.forecasts import narrowing_impact
from shelfcast.session import create_small_df
from shelfcast.settings import LAGS, FeatureSettings
from tests.shops import order
from tests.support import ReferenceRidge, rmse, to_sorted_rows, run_sql


def compute_expected_impact(folder: str) -> list[tuple]:
    full_pdf = run_sql("feature_snapshot", folder).to_pandas()
    rounded_pdf = (
        full_pdf.filter(
            regex="item_cnt_day|^(warehouse|item_category)_id_avg_item_price"
        )
        .round(9)
        .round()
    )
    snapshots = {"full": full_pdf, "narrow": full_pdf.assign(**rounded_pdf)}
    models = {
        name: ReferenceRidge(pdf[pdf.split == "train"], feature_names(LAGS))
        for name, pdf in snapshots.items()
    }
    preds_pdf = pd.DataFrame(
        {name: model.predict(snapshots[name]) for name, model in models.items()}
    )
    holdout_pdf = full_pdf[CELL].merge(
        run_sql("holdout_actuals", folder).to_pandas(), "left", CELL
    )
    preds_pdf = preds_pdf.assign(
        actual=full_pdf.item_cnt_day.fillna(holdout_pdf.item_cnt_day),
        gap=abs(preds_pdf.full - preds_pdf.narrow),
    )
    return [
        (
            split,
            len(pdf),
            *(rmse(pdf[name] - pdf.actual) for name in models),
            pdf.gap.mean(),
            pdf.gap.max(),
        )
        for split, pdf in preds_pdf.groupby(full_pdf.split)
    ]


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_impact_matches_reference_ridge_on_rounded_rows(spark, request, tables, output):
    folder = request.getfixturevalue(tables)
    result_df = narrowing_impact(spark, folder, output)
    assert result_df.columns == [
        "split",
        "cells",
        "full_rmse",
        "narrow_rmse",
        "mean_gap",
        "max_gap",
    ]
    rows = to_sorted_rows(result_df)
    assert rows == [approx(row, abs=1e-7) for row in compute_expected_impact(folder)]
    for split, cell_count, full_rmse, narrow_rmse, _, max_gap in rows:
        saved_df = get_snapshot_table(spark, output).read([split])
        assert to_sorted_rows(saved_df, "count(*)", "count(item_cnt_day)") == [
            (cell_count, 0 if split == "test" else cell_count)
        ]
        assert {
            dict(saved_df.dtypes)[name]
            for name in ("date_block_num", "warehouse_id", "item_cnt_day")
        } == {"smallint"}
        assert abs(full_rmse - narrow_rmse) <= max_gap


def test_only_train_split_must_be_non_empty(spark, shop):
    train_only_df = narrowing_impact(
        spark, shop(order_log=[order(50, 1, 1, 2.5)]).folder
    )
    assert to_sorted_rows(train_only_df) == [("train", 1, 0, 0.5, 0.5, 0.5)]
    with pytest.raises(EmptySplitError, match="train"):
        narrowing_impact(spark, shop(order_log=[order(120, 1, 1, 1)]).folder)


def test_prediction_sort_merge_join_uses_item_id_as_first_key(spark, shop, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = narrowing_impact(session, shop(order_log=[order(50, 1, 1, 2.5)]).folder)
    result_df.explain()
    assert re.findall(r"SortMergeJoin \[(\w+)#", capsys.readouterr().out) == ["item_id"]
    assert to_sorted_rows(result_df) == [("train", 1, 0, 0.5, 0.5, 0.5)]


def test_rounding_ignores_floating_point_summation_error(spark):
    totals = [
        [2.4999999999999996],
        [2.5000000000000004],
        [3.4999999999999996],
        [2.500001],
        [3.499999],
    ]
    df = downcast_columns(create_small_df(spark, totals, "item_cnt_day double"))
    assert [row.item_cnt_day for row in df.collect()] == [2, 2, 4, 3, 3]


def test_next_week_features_use_same_rounding_as_training(shop):
    pipeline = Features(
        shop(order_log=[order(142, 1, 1, 2.75)]), FeatureSettings(narrow=True)
    )
    assert to_sorted_rows(pipeline.coming_week(), "item_cnt_day_lag_1") == [(3,)]
