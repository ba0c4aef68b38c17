"""Queries that load new exports into a store and incrementally refresh its tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.columns import union_all
from shelfcast.operators.lead_times import (
    aggregate_planned_routes,
    filter_valid_receipts,
)
from shelfcast.plans.features import Features
from shelfcast.plans.loading import CATALOG_CHANGES, ORDERS, RECEIPTS, refused_lines
from shelfcast.plans.refresh import (
    StoredCatalog,
    StoredDemand,
    StoredLeadTimes,
    StoredPanel,
)
from shelfcast.session import make_scratch_path
from shelfcast.settings import ArrivalMonths
from shelfcast.sources.exports import parse_lines
from shelfcast.sources.tables import Tables


def load_order_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the order exports into a table partitioned by week, quarantine invalid lines and return the valid ones."""
    table = ORDERS.load(
        Tables(spark, folder)["order_files"], _resolve_store_path(spark, output)
    )
    return table.read().drop("line_no", "exported_at")


def load_receipt_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the receipt exports with normalized column names, quarantine invalid lines and return the valid ones."""
    table = RECEIPTS.load(
        Tables(spark, folder)["receipt_files"], _resolve_store_path(spark, output)
    )
    return table.read().drop("line_no", "exported_at")


def load_catalog_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the catalog exports with either delimiter, quarantine invalid lines and return the valid ones."""
    table = CATALOG_CHANGES.load(
        Tables(spark, folder)["catalog_files"], _resolve_store_path(spark, output)
    )
    return table.read().drop("line_no")


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected lines from all exports, each with its first validation error. Nothing is written."""
    tables = Tables(spark, folder)
    feeds = {
        "order_files": ORDERS,
        "receipt_files": RECEIPTS,
        "catalog_files": CATALOG_CHANGES,
    }
    return union_all(
        refused_lines(parse_lines(tables[name], feed.layout)).selectExpr(
            f"'{feed.name}' AS feed", "*"
        )
        for name, feed in feeds.items()
    )


def catalog_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the catalog exports into the stored catalog and return every SKU with its change status."""
    pipeline = Features(Tables(spark, folder))
    store_path = _resolve_store_path(spark, output)
    catalog = StoredCatalog(spark, store_path)
    baseline = catalog.start(pipeline.catalog)
    CATALOG_CHANGES.load(pipeline.tables["catalog_files"], store_path)
    catalog.refresh()
    return catalog.changes_since(baseline)


def delivery_times_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    months: ArrivalMonths = ArrivalMonths(),
) -> DataFrame:
    """Upsert measured median lead times into the stored lookup and return every route with its change status."""
    tables = Tables(spark, folder)
    lookup = StoredLeadTimes(spark, _resolve_store_path(spark, output))
    baseline = lookup.start(aggregate_planned_routes(tables["delivery_times"]))
    lookup.refresh(filter_valid_receipts(tables["receipt_log"], months), months)
    return lookup.changes_since(baseline)


def weekly_demand_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge new and late-arriving orders into the stored weekly demand and return every cell with its change status."""
    pipeline = Features(Tables(spark, folder))
    store_path = _resolve_store_path(spark, output)
    demand = StoredDemand(spark, store_path, pipeline.catalog)
    baseline = demand.start(pipeline.lines)
    ORDERS.load(pipeline.tables["order_files"], store_path)
    demand.refresh()
    return demand.changes_since(baseline)


def panel_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Propagate new and late-arriving orders to the stored panel and return every cell with its change status."""
    pipeline = Features(Tables(spark, folder))
    store_path = _resolve_store_path(spark, output)
    demand = StoredDemand(spark, store_path, pipeline.catalog)
    panel = StoredPanel(spark, store_path, demand.table)
    demand.start(pipeline.lines)
    baseline = panel.start()
    ORDERS.load(pipeline.tables["order_files"], store_path)
    demand.refresh()
    panel.refresh()
    return panel.changes_since(baseline)


def _resolve_store_path(spark: SparkSession, output: str | None) -> str:
    return output or make_scratch_path(spark, "store")
