"""Queries for weekly demand and the zero-filled panel derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.names import CELL, DEMAND_COLUMNS, SERIES_KEY
from shelfcast.operators import coverage, demand
from shelfcast.operators.panel import Panel
from shelfcast.operators.splits import assign_split
from shelfcast.plans.features import Features
from shelfcast.settings import LAGS, FeatureSettings, Weeks
from shelfcast.sources.tables import Tables


def weekly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the outlier-filtered order history by week, warehouse and SKU."""
    return Features(Tables(spark, folder)).demand().selectExpr(*DEMAND_COLUMNS)


def weekly_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross product of active warehouses and active SKUs within each week."""
    return Panel.of(Features(Tables(spark, folder)).demand()).cells().selectExpr(*CELL)


def weekly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly grid with zero-filled demand, product attributes and planned lead times."""
    pipeline = Features(Tables(spark, folder))
    return Panel.of(pipeline.demand()).cells(pipeline.lead_times)


def mean_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly mean price, total quantity and mean quantity for each SKU, warehouse and category."""
    return demand.compute_mean_encodings(Features(Tables(spark, folder)).demand())


def attach_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the panel with the nine same-week mean encodings for each cell's SKU, warehouse and category."""
    pipeline = Features(Tables(spark, folder))
    return Panel.of(pipeline.demand(), encoded=True).cells(pipeline.lead_times)


def panel_lookup(
    spark: SparkSession,
    folder: str,
    series: Sequence[int] = (3, 508, 1),
    weeks: Sequence[int] = (140, 141, 142),
) -> DataFrame:
    """Spot-check one (warehouse, item, variant) series: return each week's quantity with the holdout lag it should equal."""
    return Features(Tables(spark, folder)).spot_check(
        dict(zip(SERIES_KEY, series, strict=True)), weeks
    )


def weekly_active_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the active warehouses and SKUs per week to show the grid's size and sparsity."""
    return coverage.count_active_keys(Features(Tables(spark, folder)).demand())


def approx_grid_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each week's grid size directly from the order log, to size a cluster before building the panel."""
    return coverage.estimate_grid_size(Features(Tables(spark, folder)).lines)


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each series' length and gaps, which determine how many of its lags must be imputed."""
    return coverage.compute_series_coverage(
        Panel.of(Features(Tables(spark, folder)).demand(), LAGS).by_sku().cells(), LAGS
    )


def train_val_split(
    spark: SparkSession, folder: str, weeks: Weeks = Weeks()
) -> DataFrame:
    """Return the sizes of the panel's stale, train, validation and unused splits."""
    demand_df = Features(Tables(spark, folder), FeatureSettings(weeks)).demand()
    return coverage.compute_split_sizes(
        assign_split(Panel.of(demand_df).by_sku().cells(), weeks)
    )
