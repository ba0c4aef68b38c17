"""Queries that replay a stored log through a streaming job in micro-batches and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.accuracy import get_latest_forecasts
from shelfcast.operators.cleaning import clean_catalog
from shelfcast.session import make_scratch_path
from shelfcast.sources.schemas import EXPORT_LINES, ORDER_FACTS, RECEIPT_LOG
from shelfcast.sources.tables import Tables
from shelfcast.streaming.orders import (
    ForecastErrorsJob,
    OrderIngestJob,
    SeriesLagsJob,
    WeeklyDemandJob,
)
from shelfcast.streaming.receipts import LeadTimeStatisticsJob
from shelfcast.streaming.sources import replay_as_stream


def stream_order_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order exports and return an ingestion summary for each export."""
    job = OrderIngestJob(spark, make_scratch_path(spark, "ingest"))
    return job.catch_up(
        replay_as_stream(Tables(spark, folder), "order_files", EXPORT_LINES)
    )


def stream_weekly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order log and return the weekly demand for each cell."""
    tables = Tables(spark, folder)
    job = WeeklyDemandJob(
        make_scratch_path(spark, "demand"), clean_catalog(tables["item_catalog"])
    )
    return job.catch_up(replay_as_stream(tables, "order_log", ORDER_FACTS))


def stream_series_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order log and return the latest quantity lags for each series."""
    tables = Tables(spark, folder)
    job = SeriesLagsJob(
        make_scratch_path(spark, "lags"), clean_catalog(tables["item_catalog"])
    )
    return job.catch_up(replay_as_stream(tables, "order_log", ORDER_FACTS))


def stream_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order log and return the errors of the issued forecasts by model, week and warehouse."""
    tables = Tables(spark, folder)
    job = ForecastErrorsJob(
        make_scratch_path(spark, "errors"),
        get_latest_forecasts(tables["issued_forecasts"]),
    )
    return job.catch_up(replay_as_stream(tables, "order_log", ORDER_FACTS))


def stream_lead_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the receipt log and return the lead-time statistics for each route."""
    job = LeadTimeStatisticsJob(spark, make_scratch_path(spark, "routes"))
    return job.catch_up(
        replay_as_stream(Tables(spark, folder), "receipt_log", RECEIPT_LOG)
    )
