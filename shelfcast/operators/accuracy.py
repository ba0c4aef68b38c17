"""Accuracy of previously issued forecasts, measured against actual orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.functions.expressions import stack_sql
from shelfcast.functions.metrics import error_measures, mae, rmse
from shelfcast.functions.parsing import is_finite
from shelfcast.functions.periods import Calendar
from shelfcast.names import (
    ACTUAL,
    CATEGORY,
    CELL,
    ERROR,
    FORECAST,
    ITEM,
    MANUFACTURER,
    MODEL,
    QUANTITY,
    SKU_KEY,
    WAREHOUSE,
    WEEK,
    prediction_name,
)
from shelfcast.operators.cleaning import (
    clean_orders,
    get_max_row_per_key,
    prefilter_orders_by_weeks,
    parse_code_column,
)
from shelfcast.operators.columns import aggregate
from shelfcast.operators.joins import lookup_join
from shelfcast.session import materialize_and_observe


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts with a finite value and valid warehouse and item codes. A cell may still have several forecasts."""
    return parse_code_column(
        parse_code_column(forecasts.where(is_finite(col(FORECAST))), WAREHOUSE), ITEM
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast per model and cell, breaking `issued_at` ties by the highest value."""
    return get_max_row_per_key(
        filter_valid_forecasts(forecasts), [MODEL, *CELL], ["issued_at", FORECAST]
    ).drop("issued_at")


def get_latest_week_forecasts(forecasts: DataFrame, model: str) -> DataFrame:
    """Return a model's latest forecasts for the last week in which it has a valid forecast."""
    model_df = forecasts.where(col(MODEL) == model)
    return get_latest_forecasts(
        model_df.where(
            col(WEEK) == filter_valid_forecasts(model_df).agg(F.max(WEEK)).scalar()
        )
    )


def get_forecast_week_range(forecasts: DataFrame) -> range:
    """Return the range from the first to the last forecast week, inclusive."""
    [(min_week, max_week)] = forecasts.selectExpr(
        f"min({WEEK})", f"max({WEEK})"
    ).collect()
    return range(0) if min_week is None else range(min_week, max_week + 1)


def aggregate_actuals(
    orders: DataFrame, weeks: range, calendar: Calendar = Calendar()
) -> DataFrame:
    """Sum raw order quantities per cell as `actual` for the given weeks, including returns and outliers."""
    cleaned_df = clean_orders(
        prefilter_orders_by_weeks(orders, weeks, calendar), calendar=calendar
    )
    order_lines = cleaned_df.where(f"{WEEK} >= {weeks.start} AND {WEEK} < {weeks.stop}")
    return aggregate(order_lines, CELL, {ACTUAL: f"sum({QUANTITY})"})


def score_forecasts(latest_forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left join the latest forecasts to actuals and compute the error. Cells without orders have an actual of 0."""
    return _with_error(latest_forecasts.join(actuals, CELL, "left"))


def outer_join_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return the rows of `score_forecasts`, plus cells with orders but no forecast in the weeks each model covers."""
    model_weeks, row_count = materialize_and_observe(
        filter_valid_forecasts(forecasts).selectExpr(MODEL, WEEK).distinct()
    )
    model_actuals = lookup_join(actuals, model_weeks, [WEEK], row_count, "inner")
    return _with_error(
        get_latest_forecasts(forecasts).join(model_actuals, [MODEL, *CELL], "full")
    )


def _with_error(joined_df: DataFrame) -> DataFrame:
    actual_expr = f"coalesce({ACTUAL}, 0)"
    return joined_df.selectExpr(
        MODEL,
        *CELL,
        f"{actual_expr} AS {ACTUAL}",
        FORECAST,
        f"{FORECAST} - {actual_expr} AS {ERROR}",
    )


def pivot_forecasts_by_model(
    forecasts: DataFrame, actuals: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return one row per cell forecast by any of `models`, with each model's latest forecast and the actual."""
    latest_expr = f"max(struct(issued_at, {FORECAST}))"
    agg_exprs = {
        prediction_name(
            name
        ): f"({latest_expr} FILTER (WHERE {MODEL} = '{name}')).{FORECAST}"
        for name in models
    }
    pivoted_df = aggregate(
        filter_valid_forecasts(forecasts).where(col(MODEL).isin(*models)),
        CELL,
        agg_exprs,
    )
    count_expr = " + ".join(f"CAST({name} IS NOT NULL AS INT)" for name in agg_exprs)
    joined_df = pivoted_df.join(actuals, CELL, "left")
    return joined_df.selectExpr(
        *CELL,
        *agg_exprs,
        f"{count_expr} AS model_count",
        f"coalesce({ACTUAL}, 0) AS {ACTUAL}",
    )


def compute_weekly_errors(joined_df: DataFrame) -> DataFrame:
    """Compute error metrics and demand without a forecast per model and week, from the output of `outer_join_actuals`."""
    agg_exprs = {
        "cells": f"count({ERROR})",
        "forecast_total": f"sum({FORECAST})",
        "actual_total": f"sum({ACTUAL}) FILTER (WHERE {ERROR} IS NOT NULL)",
        **error_measures(ERROR),
        "uncovered_cells": f"count_if({ERROR} IS NULL)",
        "uncovered_quantity": f"sum(if({ERROR} IS NULL, {ACTUAL}, 0))",
    }
    return aggregate(joined_df, [MODEL, WEEK], agg_exprs)


def compute_warehouse_errors(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics per model, week and warehouse."""
    agg_exprs = {
        "cells": "count(*)",
        "actual_total": f"sum({ACTUAL})",
        "rmse": rmse(ERROR),
        "mae": mae(ERROR),
    }
    return aggregate(scored_df, [MODEL, WEEK, WAREHOUSE], agg_exprs)


def compute_segment_errors(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics and rank models by RMSE, overall and per warehouse, category and manufacturer."""
    segments = [
        "'all', 0L",
        f"'warehouse', {WAREHOUSE}",
        f"'category', {CATEGORY}",
        f"'fabricator', {MANUFACTURER}",
    ]
    stacked_df = scored_df.selectExpr(
        stack_sql(segments, "segment", "segment_id"), MODEL, ERROR
    )
    rank_expr = f"row_number() OVER (PARTITION BY segment, segment_id ORDER BY round(rmse, 6), {MODEL})"
    metrics_df = aggregate(
        stacked_df, ["segment", "segment_id", MODEL], error_measures(ERROR)
    )
    return metrics_df.selectExpr("*", f"{rank_expr} AS model_rank")


def get_largest_errors(scored_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` cells by absolute error per model and warehouse. Spark applies the limit in each task before the shuffle."""
    order_by = f"round(abs({ERROR}), 6) DESC, {', '.join([WEEK, *SKU_KEY])}"
    rank_expr = (
        f"row_number() OVER (PARTITION BY {MODEL}, {WAREHOUSE} ORDER BY {order_by})"
    )
    ranked_df = scored_df.selectExpr(
        MODEL, *CELL, f"{rank_expr} AS miss_rank", ACTUAL, FORECAST, ERROR
    )
    return ranked_df.where(f"miss_rank <= {top_n}")
