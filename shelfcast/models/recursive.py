"""Recursive multi-step forecasting, where each week's forecast becomes a lag feature for the next."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.functions.expressions import double, stack_sql
from shelfcast.models.ridge import RidgeModel
from shelfcast.names import FORECAST, QUANTITY, SERIES_KEY, WEEK, lag_name


def forecast_recursively(
    latest_df: DataFrame, model: RidgeModel, lags: Sequence[int], horizon: int
) -> DataFrame:
    """Forecast each series for the `horizon` weeks after its row in `latest_df`.

    The features of `model` must be the quantity `lags`, and `latest_df` must contain every lag below
    `max(lags)`. The model is linear, so the recursion is unrolled once into weights on the observed
    weeks, and the query plan does not grow with each step.
    """
    lag_cols = [lag_name(QUANTITY, lag) for lag in range(max(lags))]
    coefficients = np.divide(model.weights, model.scaler.scales)
    # Each week is a linear combination of the observed quantities and a constant term, ordered newest first.
    *week_weights, constant = np.eye(len(lag_cols) + 1)
    step_exprs = []
    for step in range(1, horizon + 1):
        centred = [
            week_weights[lag - 1] - mean * constant
            for lag, mean in zip(lags, model.scaler.means, strict=True)
        ]
        week_weights.insert(0, model.intercept * constant + coefficients @ centred)
        terms = [
            f"{double(weight)} * {name}"
            for weight, name in zip(week_weights[0], [*lag_cols, "1"], strict=True)
        ]
        step_exprs.append(f"{step}, {' + '.join(terms)}")
    forecasts_df = latest_df.selectExpr(
        WEEK, *SERIES_KEY, stack_sql(step_exprs, "horizon", FORECAST)
    )
    return forecasts_df.selectExpr(
        f"{WEEK} + horizon AS {WEEK}", *SERIES_KEY, "horizon", FORECAST
    )
