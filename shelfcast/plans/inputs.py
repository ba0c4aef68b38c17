"""Jobs that prepare the raw tables for forecasting."""

from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, expr, lit, nanvl, when

from shelfcast.functions.parsing import has_value, parse_time
from shelfcast.functions.periods import Calendar
from shelfcast.names import QUANTITY, SPLIT, TEST, TRAIN, WEEK
from shelfcast.operators.cleaning import (
    clean_orders,
    delivery_entries,
    handle_missing,
    readable_catalog,
)
from shelfcast.operators.columns import with_columns_no_pushdown
from shelfcast.plans.features import FORECAST_INPUTS
from shelfcast.session import create_small_df
from shelfcast.settings import Weeks
from shelfcast.sources.schemas import ORDER_LOG
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import Tables

# Partition of the split order log for rows with a missing or unparseable date.
UNDATED = "undated"


def prepare_inputs(
    tables: Tables, output: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Overwrite the typed orders, catalogue and lead times under `output`, and return a row count audit.

    Incomplete orders and lead times are dropped, and the catalogue is zero-filled. Row counts are
    observed during the write, so each table is read once. Malformed CSV lines are excluded from
    the counts and written to `quarantine`.
    """
    tables.check(*FORECAST_INPUTS)
    audit_rows = []
    clean_orders_fn = partial(clean_orders, calendar=calendar)
    for table_name, clean_fn in zip(
        FORECAST_INPUTS,
        (clean_orders_fn, readable_catalog, delivery_entries),
        strict=True,
    ):
        if tables.is_csv(table_name):
            StoredTable(tables.spark, f"{output}/quarantine/{table_name}").replace(
                tables.refused_lines(table_name)
            )
        input_metrics = Observation()
        output_metrics = Observation()
        cleaned_df = clean_fn(
            tables[table_name].observe(input_metrics, expr("count(*) AS rows"))
        )
        non_missing_count = reduce(
            add,
            [
                count_if(has_value(col(field.name), field.dataType))
                for field in cleaned_df.schema
            ],
        )
        cleaned_df = cleaned_df.observe(
            output_metrics, expr("count(*) AS rows"), non_missing_count.alias("present")
        )
        StoredTable(tables.spark, f"{output}/{table_name}").replace(
            handle_missing(cleaned_df, "zero")
        )
        rows_in = input_metrics.get["rows"]
        rows_kept = output_metrics.get["rows"]
        zero_filled = (
            rows_kept * len(cleaned_df.columns) - output_metrics.get["present"]
        )
        audit_rows.append(
            (table_name, rows_in, rows_kept, rows_in - rows_kept, zero_filled)
        )
    audit_schema = "table_name string, rows_in bigint, rows_kept bigint, rows_dropped bigint, zero_filled bigint"
    return create_small_df(tables.spark, audit_rows, audit_schema)


def write_holdout_split(
    orders_df: DataFrame,
    output: str,
    holdout_week: int = Weeks().holdout,
    calendar: Calendar = Calendar(),
) -> StoredTable:
    """Split the raw order log at the holdout week and overwrite `output` with CSV files that have a header.

    Earlier weeks go to 'train' and the holdout week to 'test'. Later weeks are incomplete and
    are dropped. Rows without a parseable date go to 'undated'. No shuffle is required.
    """
    with_time_df = with_columns_no_pushdown(
        orders_df, {"time": parse_time(col("order_date"))}
    )
    with_week_df = with_columns_no_pushdown(
        with_time_df, {WEEK: calendar.week(col("time"))}
    )
    week_col = col(WEEK)
    split_col = (
        when(week_col < holdout_week, TRAIN)
        .when(week_col == holdout_week, TEST)
        .when(week_col.isNull(), UNDATED)
    )
    split_df = with_week_df.withColumns(
        {SPLIT: split_col, QUANTITY: nanvl(QUANTITY, lit(None))}
    ).na.drop(subset=[SPLIT])
    schema = {SPLIT: "string", **ORDER_LOG}
    return StoredTable(
        orders_df.sparkSession, output, schema, file_format="csv", partition_by=SPLIT
    ).replace(split_df)
