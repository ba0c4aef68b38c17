"""Queries that clean, enrich and filter outliers from the order log."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.names import TEST, TRAIN
from shelfcast.operators import cleaning
from shelfcast.operators.outliers import count_lines_within_caps, compare_caps
from shelfcast.plans import inputs
from shelfcast.plans.features import Features
from shelfcast.session import make_scratch_path
from shelfcast.settings import OutlierCaps, FeatureSettings, QuantileRule, Weeks
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import Tables

_QUANTILE_OUTLIER_SETTINGS = FeatureSettings(outliers=QuantileRule())


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid order lines with typed columns and a week number."""
    return cleaning.clean_orders(Tables(spark, folder)["order_log"])


def rejected_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write rejected order lines to a quarantine table and return them, each with its first validation error."""
    rejected_df = cleaning.get_rejected_orders(Tables(spark, folder)["order_log"])
    return (
        StoredTable(spark, output or make_scratch_path(spark, "rejected"))
        .replace(rejected_df)
        .read()
    )


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog deduplicated to one row per SKU, with missing values filled with zero."""
    return cleaning.clean_catalog(Tables(spark, folder)["item_catalog"])


def enrich_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid order lines joined with each SKU's price, manufacturer and category."""
    return Features(Tables(spark, folder)).priced_lines()


def outlier_filter_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enriched historical order lines within the fixed quantity and price caps."""
    return Features(Tables(spark, folder)).trimmed_lines()


def outlier_filter_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enriched historical order lines within caps derived from their percentiles."""
    return Features(Tables(spark, folder), _QUANTILE_OUTLIER_SETTINGS).trimmed_lines()


def outlier_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both percentile caps and the number of lines each retains, in bounded memory for any history size."""
    pipeline = Features(Tables(spark, folder), _QUANTILE_OUTLIER_SETTINGS)
    return count_lines_within_caps(pipeline.history_counts, pipeline.caps)


def outlier_rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the number of lines and SKUs retained per category under the fixed and percentile caps."""
    pipeline = Features(Tables(spark, folder), _QUANTILE_OUTLIER_SETTINGS)
    return compare_caps(pipeline.history_counts, OutlierCaps(), pipeline.caps)


def prepare_inputs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the three forecast inputs as typed tables and return their kept, dropped and filled row counts."""
    return inputs.prepare_inputs(
        Tables(spark, folder), output or make_scratch_path(spark, "inputs")
    )


def holdout_cut(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    week: int = Weeks().holdout,
) -> DataFrame:
    """Split the raw order log into history and holdout files, then read both back."""
    split_table = inputs.write_holdout_split(
        Tables(spark, folder)["order_log"],
        output or make_scratch_path(spark, "cut"),
        week,
    )
    return split_table.read([TRAIN, TEST])
