"""Data profiling queries for the raw tables and the order history."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.names import (
    CATEGORY,
    MANUFACTURER,
    ORDERED_AT,
    PRICE,
    QUANTITY,
    ROUTE_KEY,
    SERIES_KEY,
    SKU_KEY,
    WAREHOUSE,
    WEEK,
)
from shelfcast.operators import audits, ordering, profiles
from shelfcast.operators.cleaning import catalog_entries, clean_orders, delivery_entries
from shelfcast.operators.columns import pack_sku, union_all, unpack_sku
from shelfcast.operators.outliers import within_caps_sql
from shelfcast.operators.percentiles import ValueCounts
from shelfcast.plans.features import FORECAST_INPUTS, Features
from shelfcast.session import make_scratch_path
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import Tables

_NUMERIC_COLUMNS = [WEEK, WAREHOUSE, QUANTITY, PRICE, MANUFACTURER, CATEGORY]


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the four raw tables: their shape, and each column's type and null and missing value counts."""
    tables = Tables(spark, folder)
    return union_all(
        profiles.column_profile(tables[name], name)
        for name in (*FORECAST_INPUTS, "receipt_log")
    )


def describe_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for each numeric column of the history, before and after outlier removal."""
    return profiles.describe(_count_history_values(spark, folder))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for each numeric column of the history, before and after outlier removal."""
    return profiles.box_statistics(_count_history_values(spark, folder))


def _count_history_values(spark: SparkSession, folder: str) -> ValueCounts:
    pipeline = Features(Tables(spark, folder))
    return profiles.counts_by_stage(
        pipeline.history_lines(), _NUMERIC_COLUMNS, within_caps_sql(pipeline.caps)
    )


def column_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the range of each column of the outlier-filtered history, to help choose storage types."""
    return profiles.column_ranges(
        Features(Tables(spark, folder)).trimmed_lines(), [ORDERED_AT, *_NUMERIC_COLUMNS]
    )


def head_tail(
    spark: SparkSession, folder: str, head: int = 10, tail: int = 5
) -> DataFrame:
    """Return the earliest `head` and latest `tail` order lines."""
    orders_df = clean_orders(Tables(spark, folder)["order_log"])
    return ordering.get_head_and_tail(
        orders_df, [ORDERED_AT, *SERIES_KEY, QUANTITY], head, tail
    )


def sample_rows(
    spark: SparkSession, folder: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of order lines."""
    return ordering.sample(clean_orders(Tables(spark, folder)["order_log"]), size, seed)


def order_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order date with its model week number, continuous week number and month."""
    return audits.build_order_calendar(Tables(spark, folder)["order_log"])


def sku_keys(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the ordered SKUs with one packed key each and return the number of raw spellings per key."""
    packed_df = pack_sku(
        audits.summarize_raw_item_codes(Tables(spark, folder)["order_log"])
    )
    return unpack_sku(
        StoredTable(spark, output or make_scratch_path(spark, "skus"))
        .replace(packed_df)
        .read()
    )


def unknown_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Find ordered SKUs that are missing from the catalog, whose price and attributes therefore default to zero."""
    tables = Tables(spark, folder)
    catalog_df = tables["item_catalog"]
    return audits.find_unmatched_skus(
        clean_orders(tables["order_log"]),
        catalog_entries(catalog_df),
        catalog_df.count(),
    )


def dimension_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the catalog and the lead-time lookup, distinguishing exact duplicates from conflicts."""
    tables = Tables(spark, folder)
    dimensions = {
        "item_catalog": (catalog_entries, SKU_KEY),
        "delivery_times": (delivery_entries, ROUTE_KEY),
    }
    return union_all(
        audits.find_duplicate_keys(parse_entries(tables[name]), key_columns)
        .withColumnsRenamed(
            dict(zip(key_columns, ["code_number", "second_id"], strict=True))
        )
        .selectExpr(f"'{name}' AS table_name", "*")
        for name, (parse_entries, key_columns) in dimensions.items()
    )
