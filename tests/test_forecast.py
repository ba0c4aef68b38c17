"""End-to-end tests for the forecast job."""

import json
import logging
from dataclasses import replace

import pytest
from pytest import approx
from shelfcast.names import CELL
from shelfcast.queries import forecasts
from shelfcast.sources.stored import VersionedArtifact
from tests.shops import order
from tests.support import rmse, run_sql

BASE_PREDICTION_COLUMNS = ["ridge_pred", "boosted_pred", "forest_pred"]
STEADY_ORDERS = [
    order(week, warehouse, 10, week % 7)
    for week in range(100, 144)
    for warehouse in (1, 2)
]


@pytest.fixture(scope="module")
def published(spark, sample_folder, tmp_path_factory):
    """Run the forecast with default settings and return its output directory and result."""
    output_dir = str(tmp_path_factory.mktemp("forecast"))
    return (
        output_dir,
        forecasts.demand_forecast(spark, sample_folder, output_dir).toPandas(),
    )


def versions(spark, output_dir, *artifact_names):
    return [
        VersionedArtifact(spark, f"{output_dir}/{name}").version().number
        for name in artifact_names
    ]


def test_every_model_forecasts_every_holdout_cell(sample_folder, published):
    actuals_pdf = (
        run_sql("holdout_actuals", sample_folder).to_pandas().sort_values(CELL)
    )
    forecasts_by_model = dict(
        list(published[1].sort_values(CELL).groupby("model_name"))
    )
    assert set(forecasts_by_model) == {"ridge", "boosted", "forest", "stack"}
    for forecast_pdf in forecasts_by_model.values():
        assert forecast_pdf[CELL].values.tolist() == actuals_pdf[CELL].values.tolist()
        assert (
            forecast_pdf.actual.values == approx(actuals_pdf.item_cnt_day.values)
            and forecast_pdf.item_cnt_week.notna().all()
        )
