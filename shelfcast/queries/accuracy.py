"""Accuracy queries for the forecasts issued to the ordering system."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.validation import stack_weights
from shelfcast.names import BASE_MODELS, STACKED_MODEL
from shelfcast.operators import accuracy
from shelfcast.operators.cleaning import clean_catalog
from shelfcast.operators.demand import join_catalog
from shelfcast.session import make_scratch_path
from shelfcast.sources.forecasts import ForecastFiles
from shelfcast.sources.tables import Tables


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Join each model's latest forecasts to actuals by panel key, including actuals that have no forecast."""
    return accuracy.outer_join_actuals(*_load_forecasts_and_actuals(spark, folder))


def forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly error metrics for each model, along with the demand it did not forecast."""
    return accuracy.compute_weekly_errors(forecast_vs_actual(spark, folder))


def forecast_errors_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate and rank the models overall and by warehouse, category and manufacturer."""
    catalog_df = clean_catalog(Tables(spark, folder)["item_catalog"])
    return accuracy.compute_segment_errors(
        join_catalog(_load_scored_forecasts(spark, folder), catalog_df)
    )


def largest_forecast_misses(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the `count` largest forecast errors for each model and warehouse."""
    return accuracy.get_largest_errors(_load_scored_forecasts(spark, folder), count)


def align_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the four models' forecasts into one row per panel key, alongside the actual quantity."""
    return accuracy.pivot_forecasts_by_model(
        *_load_forecasts_and_actuals(spark, folder), [*BASE_MODELS, STACKED_MODEL]
    )


def stack_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the three base models by their weight in a stacked ensemble fitted on forecasts issued in advance."""
    return stack_weights(
        accuracy.pivot_forecasts_by_model(
            *_load_forecasts_and_actuals(spark, folder), BASE_MODELS
        ),
        BASE_MODELS,
    )


def prediction_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export each model's latest forecasts to a separate set of files and read them all back."""
    forecast_files = ForecastFiles(spark, output or make_scratch_path(spark, "export"))
    forecast_files.write(
        accuracy.get_latest_forecasts(Tables(spark, folder)["issued_forecasts"])
    )
    return forecast_files.read()


def _load_forecasts_and_actuals(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, folder)
    forecasts_df = tables["issued_forecasts"]
    return forecasts_df, accuracy.aggregate_actuals(
        tables["order_log"], accuracy.get_forecast_week_range(forecasts_df)
    )


def _load_scored_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    forecasts_df, actuals_df = _load_forecasts_and_actuals(spark, folder)
    return accuracy.score_forecasts(
        accuracy.get_latest_forecasts(forecasts_df), actuals_df
    )
