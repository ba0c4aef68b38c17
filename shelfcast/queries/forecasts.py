"""Queries for model training, forecasting and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import validation
from shelfcast.models.boosted import BoostedModel
from shelfcast.models.forest import ForestModel
from shelfcast.models.recursive import forecast_recursively
from shelfcast.models.ridge import RidgeModel
from shelfcast.names import (
    BASE_MODELS,
    CATEGORY,
    CELL,
    DELIVERY,
    FORECAST,
    MODEL,
    QUANTITY,
    STACKED_MODEL,
    TRAIN,
    WEEK,
    lag_name,
    lag_names,
    prediction_name,
)
from shelfcast.operators.splits import filter_splits
from shelfcast.plans.cycle import run_cycle
from shelfcast.plans.features import Features
from shelfcast.plans.forecast import Forecast, run_forecast, score_with_saved
from shelfcast.plans.narrowing import measure_downcast_impact
from shelfcast.session import make_scratch_path
from shelfcast.settings import LAGS, PRODUCTION_SETTINGS, ForecastSettings
from shelfcast.sources.tables import Tables


def demand_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end forecast, and return the four models' holdout-week forecasts alongside actual demand."""
    return run_forecast(
        Tables(spark, folder), output or make_scratch_path(spark, "forecast")
    ).against_actuals()


def production_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return error metrics for the production forecast, which keeps incomplete orders and trims outliers by percentile."""
    forecast = run_forecast(
        Tables(spark, folder),
        output or make_scratch_path(spark, "production"),
        PRODUCTION_SETTINGS,
    )
    return forecast.scores().drop("mae")


def weekly_forecast_cycle(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the exports, refresh the lookup tables, retrain, and return the four models' forecasts for the coming week."""
    forecast = run_cycle(
        Tables(spark, folder), output or make_scratch_path(spark, "cycle")
    )
    return forecast.beside_features(DELIVERY, lag_name(QUANTITY, 1))


def ridge_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit, save and publish a ridge regression, and return its predictions for all splits."""
    return _fit_and_predict(spark, folder, output, "ridge")


def boosted_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit, save and publish gradient-boosted trees, and return their predictions for all splits."""
    return _fit_and_predict(spark, folder, output, "boosted")


def forest_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit, save and publish a random forest, and return its predictions for all splits."""
    return _fit_and_predict(spark, folder, output, "forest")


def stacked_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit, save and publish the three base models and a ridge meta-model, and return the predictions of all four."""
    return _fit_and_predict(spark, folder, output, *BASE_MODELS, STACKED_MODEL)


def _fit_and_predict(
    spark: SparkSession, folder: str, output: str | None, *models: str
) -> DataFrame:
    model_input_df, feature_columns = _build_model_input(spark, folder)
    forecast = Forecast(
        model_input_df,
        feature_columns,
        output or make_scratch_path(spark, models[-1]),
        ForecastSettings(models=models),
    )
    return forecast.publish().predictions.withColumnRenamed(
        prediction_name(models[-1]), FORECAST
    )


def saved_model_scoring(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save and reload the ridge model, then forecast the coming week without using any of that week's orders."""
    pipeline = Features(Tables(spark, folder))
    output = output or make_scratch_path(spark, "scoring")
    Forecast(pipeline.model_rows(), pipeline.names, output).base_model("ridge")
    return score_with_saved(
        pipeline.coming_week(), output, "ridge", f"{output}/coming_week"
    ).drop(MODEL)


def recursive_forecast(spark: SparkSession, folder: str, horizon: int = 4) -> DataFrame:
    """Recursively forecast `horizon` weeks past the history, using a ridge regression on quantity lags only."""
    pipeline = Features(Tables(spark, folder))
    lags_df = pipeline.quantity_lags(range(1, max(LAGS) + 1))
    model = RidgeModel.fit(
        filter_splits(lags_df, TRAIN), lag_names(LAGS, [QUANTITY]), QUANTITY
    )
    return forecast_recursively(
        lags_df.where(f"{WEEK} = {pipeline.holdout - 1}"), model, LAGS, horizon
    )


def ridge_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by the magnitude of their standardised ridge coefficients."""
    model_input_df, feature_columns = _build_model_input(spark, folder)
    return RidgeModel.fit(
        filter_splits(model_input_df, TRAIN), feature_columns, QUANTITY
    ).importances(spark)


def split_count_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by their split count in the gradient-boosted trees."""
    model_input_df, feature_columns = _build_model_input(spark, folder)
    return BoostedModel.fit(
        filter_splits(model_input_df, TRAIN), feature_columns, QUANTITY, CELL
    ).split_counts(spark)


def forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by their share of the random forest's total variance reduction."""
    model_input_df, feature_columns = _build_model_input(spark, folder)
    return ForestModel.fit(
        filter_splits(model_input_df, TRAIN), feature_columns, QUANTITY, CELL
    ).importances(spark)


def baseline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics for three naive baselines that the fitted models should outperform."""
    return validation.baseline_scores(
        Features(Tables(spark, folder)).quantity_lags(validation.BASELINE_LAGS)
    )


def ridge_penalty_search(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-search seven ridge penalties, returning the error metrics of each and identifying the best."""
    return validation.penalty_search(*_build_model_input(spark, folder))


def ridge_rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the ridge model as it would run in production, retraining every four weeks."""
    return validation.rolling_backtest(*_build_model_input(spark, folder))


def ridge_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the error metrics of per-category ridge models with those of a single global model."""
    return validation.ridge_per_group(*_build_model_input(spark, folder), CATEGORY)


def boosting_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics after each boosting iteration, to show where additional trees stop helping."""
    return validation.boosting_curve(*_build_model_input(spark, folder))


def narrowing_impact(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a downcast snapshot, and report its effect on ridge predictions and error for each split."""
    return measure_downcast_impact(
        Tables(spark, folder), output or make_scratch_path(spark, "narrow")
    )


def _build_model_input(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    pipeline = Features(Tables(spark, folder))
    return pipeline.model_rows(), pipeline.names
