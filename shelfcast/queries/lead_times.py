"""Queries on goods receipts and their lead times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from shelfcast.functions.parsing import (
    parse_code,
    parse_integer,
    parse_text,
    parse_time,
)
from shelfcast.names import DELIVERY, MANUFACTURER, STACKED_MODEL, WAREHOUSE
from shelfcast.operators import lead_times
from shelfcast.operators.accuracy import get_latest_week_forecasts
from shelfcast.operators.demand import join_catalog
from shelfcast.operators.ordering import with_global_row_number
from shelfcast.plans.features import Features
from shelfcast.plans.lead_time_report import export_lead_times
from shelfcast.session import make_scratch_path
from shelfcast.settings import ArrivalMonths
from shelfcast.sources.tables import Tables


def lead_time_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    months: ArrivalMonths = ArrivalMonths(),
) -> DataFrame:
    """Export lead-time statistics per manufacturer and warehouse and read them back."""
    receipts_df = Tables(spark, folder)["receipt_log"]
    return export_lead_times(
        receipts_df, output or make_scratch_path(spark, "lead-times"), months
    ).read()


def receipt_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return receipts where both timestamps are parseable, with their lead time in seconds and in whole days."""
    return lead_times.parse_receipt_times(Tables(spark, folder)["receipt_log"]).where(
        f"{DELIVERY} IS NOT NULL"
    )


def receipts_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Number all receipts by arrival time. Unparseable timestamps sort last, and the raw columns break ties."""
    receipts_df = Tables(spark, folder)["receipt_log"].select(
        parse_time(col("received_at")).alias("arrival"), "*"
    )
    return with_global_row_number(
        receipts_df,
        [asc_nulls_last(name) for name in receipts_df.columns],
        "sort_position",
    )


def receipt_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct manufacturer and warehouse names and IDs in the receipts. More names than IDs indicates misspellings."""
    parsed_columns = {
        "fabricator_names": parse_text(col("fabricator_name")),
        "warehouse_names": parse_text(col("warehouse_name")),
        "fabricator_numbers": parse_integer(col(MANUFACTURER)),
        "warehouse_numbers": parse_code(col(WAREHOUSE)),
    }
    parsed_df = Tables(spark, folder)["receipt_log"].withColumns(parsed_columns)
    return parsed_df.selectExpr(
        "count(*) AS receipts",
        *[f"count(DISTINCT {name}) AS {name}" for name in parsed_columns],
    )


def lead_time_rolling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling three-month lead-time statistics for each route and month."""
    return lead_times.compute_rolling_statistics(_load_valid_receipts(spark, folder))


def lead_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lead-time percentiles per manufacturer, per warehouse and overall, in bounded memory for any group size."""
    return lead_times.compute_segment_percentiles(_load_valid_receipts(spark, folder))


def lead_time_vs_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the planned lead times used by the forecast with the actual lead times from receipts."""
    planned_routes_df = lead_times.aggregate_planned_routes(
        Tables(spark, folder)["delivery_times"]
    )
    return lead_times.compare_to_plan(
        _load_valid_receipts(spark, folder), planned_routes_df
    )


def lead_time_demand(
    spark: SparkSession, folder: str, model: str = STACKED_MODEL
) -> DataFrame:
    """Estimate demand during the lead time for each warehouse and manufacturer from a model's latest forecasts."""
    pipeline = Features(Tables(spark, folder))
    forecasts_df = join_catalog(
        get_latest_week_forecasts(pipeline.tables["issued_forecasts"], model),
        pipeline.catalog,
    )
    return lead_times.compute_lead_time_demand(forecasts_df, pipeline.lead_times)


def _load_valid_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return lead_times.filter_valid_receipts(Tables(spark, folder)["receipt_log"])
