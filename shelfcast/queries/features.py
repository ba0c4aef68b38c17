"""Queries that build and validate model features."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.ridge import Scaler
from shelfcast.names import CELL, QUANTITY, TRAIN, lag_names
from shelfcast.operators import profiles
from shelfcast.operators.imputation import get_columns_for_method
from shelfcast.operators.narrowing import downcast_to_fit
from shelfcast.operators.splits import assemble_features, filter_splits
from shelfcast.plans.features import Features, get_actuals_table, write_snapshot
from shelfcast.session import make_scratch_path
from shelfcast.settings import FILL_RULES, LAGS
from shelfcast.sources.tables import Tables


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the panel with each series' quantity and encodings lagged by 1, 2, 3, 4 and 6 weeks, null where missing."""
    return (
        Features(Tables(spark, folder))
        .lagged_panel()
        .cells()
        .selectExpr(*CELL, QUANTITY, *lag_names(LAGS))
    )


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full history panel with encodings and imputed lags."""
    return Features(Tables(spark, folder)).training_features()


def narrow_types(spark: SparkSession, folder: str) -> DataFrame:
    """Downcast `training_features` to smaller types, rounding quantities and most encodings to integers."""
    return downcast_to_fit(training_features(spark, folder))


def imputation_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report each lag column's null count and its fill values under both sets of fill rules."""
    return (
        Features(Tables(spark, folder)).lag_report(lag_names(LAGS)).drop("value_count")
    )


def fill_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the medians used to impute price lags, in bounded memory and without materialising the full panel."""
    report_df = Features(Tables(spark, folder)).lag_report(
        get_columns_for_method("median", lag_names(LAGS), FILL_RULES)
    )
    return report_df.selectExpr(
        "column_name", "value_count", "null_count", "fill_value AS median_value"
    )


def holdout_actuals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the panel of holdout-week actuals and read it back."""
    actuals_df = Features(Tables(spark, folder)).holdout_actuals()
    return (
        get_actuals_table(spark, output or make_scratch_path(spark, "holdout"))
        .replace(actuals_df)
        .read()
    )


def holdout_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holdout week's panel with lags computed from the history, excluding the label."""
    return Features(Tables(spark, folder)).holdout_features()


def feature_snapshot(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the train, validation and test rows with their 57 features and read them back."""
    return write_snapshot(
        Features(Tables(spark, folder)), output or make_scratch_path(spark, "features")
    ).read()


def feature_label_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model input row as a label and a feature array, with the same feature order in every split."""
    pipeline = Features(Tables(spark, folder))
    return assemble_features(pipeline.model_rows(), pipeline.names)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Return `feature_label_split` with features standardised by their train mean and population standard deviation."""
    pipeline = Features(Tables(spark, folder))
    model_input_df = pipeline.model_rows()
    return assemble_features(
        model_input_df,
        Scaler.fit(filter_splits(model_input_df, TRAIN), pipeline.names).expressions(),
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feature by split, and measure validation and holdout drift relative to train."""
    pipeline = Features(Tables(spark, folder))
    return profiles.drift(pipeline.model_rows(), pipeline.names)


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report columns missing from history or holdout, and holdout values outside the historical range, before scoring."""
    return profiles.compare_ranges(
        *Features(Tables(spark, folder)).history_and_holdout()
    )
