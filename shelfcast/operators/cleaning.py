"""Clean raw orders, catalogue entries and planned lead times into typed tables without missing values."""

from collections.abc import Container, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from shelfcast.functions.parsing import (
    NULL_STRINGS,
    parse_code_number,
    has_text,
    has_value,
    is_valid_code,
    is_finite,
    may_be_in_months,
    parse_time,
)
from shelfcast.functions.periods import Calendar
from shelfcast.names import (
    CATALOG_COLUMNS,
    CATALOG_ATTRIBUTES,
    ITEM,
    ORDER_LINE_COLUMNS,
    ORDERED_AT,
    QUANTITY,
    SKU_KEY,
    VARIANT,
    WAREHOUSE,
    WEEK,
)
from shelfcast.operators.columns import with_columns_no_pushdown
from shelfcast.settings import MissingPolicy

# Beyond this many months, string matching on a raw timestamp costs as much as parsing it.
_MAX_PREFILTER_MONTHS = 12


def missing_to_null(
    df: DataFrame, null_strings: tuple[str, ...] = NULL_STRINGS
) -> DataFrame:
    """Replace NaN, infinities and `null_strings` with null in every column."""
    columns = [(field, col(field.name)) for field in df.schema]
    return df.withColumns(
        {
            field.name: when(has_value(column, field.dataType, null_strings), column)
            for field, column in columns
        }
    )


def handle_missing(df: DataFrame, policy: MissingPolicy) -> DataFrame:
    """Drop rows with missing values, or zero-fill missing numbers and strings, depending on `policy`."""
    normalized_df = missing_to_null(df)
    return (
        normalized_df.na.fill(0).na.fill("0")
        if policy == "zero"
        else normalized_df.na.drop()
    )


def clean_orders(
    orders: DataFrame,
    incomplete: MissingPolicy = "drop",
    keep: Sequence[str] = (),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Return typed order lines with their week and the `keep` columns. Duplicates, returns and outliers are retained.

    Lines without a parseable timestamp, item or warehouse are always dropped. `incomplete` controls
    whether lines with a missing variant or quantity are dropped or zero-filled.
    """
    warehouse, item = col(WAREHOUSE), col(ITEM)
    df = orders.selectExpr("order_date", WAREHOUSE, ITEM, VARIANT, QUANTITY, *keep)
    if incomplete == "zero":
        df = handle_missing(df, "zero")
    df = df.where(f"{VARIANT} IS NOT NULL").where(
        is_finite(col(QUANTITY)) & is_valid_code(warehouse) & is_valid_code(item)
    )
    df = with_columns_no_pushdown(
        df, {ORDERED_AT: parse_time(col("order_date"))}
    ).where(f"{ORDERED_AT} IS NOT NULL")
    typed_cols = {
        WEEK: calendar.week(col(ORDERED_AT)),
        WAREHOUSE: parse_code_number(warehouse),
        ITEM: parse_code_number(item),
    }
    return df.withColumns(typed_cols).selectExpr(*ORDER_LINE_COLUMNS, *keep)


def prefilter_orders_by_weeks(
    orders: DataFrame, weeks: Container[int], calendar: Calendar = Calendar()
) -> DataFrame:
    """Keep raw order lines that may fall in `weeks`, so that `clean_orders` need not parse the full history."""
    return prefilter_by_months(orders, "order_date", calendar.months_of(weeks))


def prefilter_by_months(
    df: DataFrame, time_col: str, months: Sequence[date]
) -> DataFrame:
    """Return a superset of the rows whose raw `time_col` falls in `months`. With few months, the scan skips most other rows."""
    return (
        df.where(may_be_in_months(col(time_col), months))
        if len(months) <= _MAX_PREFILTER_MONTHS
        else df
    )


def get_rejected_orders(orders: DataFrame) -> DataFrame:
    """Return the raw lines that `clean_orders` drops, each with its first invalid column and the rejection reason."""
    checks = {
        "order_date": col(ORDERED_AT).isNotNull(),
        ITEM: is_valid_code(col(ITEM)),
        VARIANT: col(VARIANT).isNotNull(),
        WAREHOUSE: is_valid_code(col(WAREHOUSE)),
        QUANTITY: is_finite(col(QUANTITY)),
    }
    first_invalid_col = coalesce(
        *[when(is_valid, None).otherwise(name) for name, is_valid in checks.items()]
    )
    parsed_df = with_columns_no_pushdown(
        orders, {ORDERED_AT: parse_time(col("order_date"))}
    )
    invalid_df = with_columns_no_pushdown(
        parsed_df, {"bad_column": first_invalid_col}
    ).where("bad_column IS NOT NULL")
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {name}" for name in ("order_date", ITEM, WAREHOUSE)
    )
    reason = when(
        has_text(expr(f"CASE bad_column {when_clauses} END")), "unreadable"
    ).otherwise("missing")
    rejected_df = invalid_df.withColumns(
        {QUANTITY: when(checks[QUANTITY], col(QUANTITY)), "reason": reason}
    )
    return rejected_df.selectExpr(*checks, "bad_column", "reason")


def parse_code_column(df: DataFrame, code_col: str) -> DataFrame:
    """Replace `code_col` with its parsed number, dropping rows whose code is invalid."""
    raw_code = col(code_col)
    return df.where(is_valid_code(raw_code)).withColumn(
        code_col, parse_code_number(raw_code)
    )


def readable_catalog(catalog: DataFrame) -> DataFrame:
    """Return catalogue rows with a valid item code, without the name columns. Missing numbers are not filled."""
    return parse_code_column(catalog, ITEM).selectExpr(*CATALOG_COLUMNS)


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """Return zero-filled catalogue rows with a valid item code. SKUs are not deduplicated."""
    return handle_missing(readable_catalog(catalog), "zero")


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalogue to one zero-filled row per SKU, so that joins cannot fan out and inflate demand.

    Among duplicates, keep the entire row with the highest price, then manufacturer, then category.
    """
    return get_max_row_per_key(catalog_entries(catalog), SKU_KEY, CATALOG_ATTRIBUTES)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, compared by `order_by`, which must list all non-key columns.

    Unlike a ranking window, this uses partial aggregation to reduce hot keys before the shuffle.
    """
    max_df = df.groupBy(*keys).agg(
        expr(f"max(struct({', '.join(order_by)})) AS winner")
    )
    return max_df.selectExpr(
        *[name if name in keys else f"winner.{name}" for name in df.columns]
    )


def delivery_entries(delivery_times: DataFrame) -> DataFrame:
    """Return the complete rows of the lead-time lookup table. Routes are not deduplicated."""
    return handle_missing(parse_code_column(delivery_times, WAREHOUSE), "drop")
