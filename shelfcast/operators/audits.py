"""Data quality checks on the keys and dates in the raw tables, to help correct issues at the source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, weekofyear, year

from shelfcast.functions.parsing import parse_time
from shelfcast.functions.periods import continuous_week, month_index, week_number
from shelfcast.names import ITEM, LINE_COUNT, QUANTITY, SKU_KEY, WEEK
from shelfcast.operators.cleaning import clean_orders
from shelfcast.operators.columns import aggregate, with_columns_no_pushdown
from shelfcast.operators.joins import lookup_join


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with more than one row. `versions` counts distinct rows, so a value above 1 indicates a conflict."""
    distinct_df = aggregate(df, df.columns, {"copies": "count(*)"})
    return aggregate(
        distinct_df, keys, {"row_count": "sum(copies)", "versions": "count(*)"}
    ).where("row_count > 1")


def find_unmatched_skus(
    order_lines: DataFrame, catalog: DataFrame, catalog_row_count: int
) -> DataFrame:
    """Return ordered SKUs missing from the catalogue, with their demand and whether another variant of the item is listed."""
    agg_exprs = {
        LINE_COUNT: "count(*)",
        "quantity": f"sum({QUANTITY})",
        "first_week": f"min({WEEK})",
        "last_week": f"max({WEEK})",
    }
    unmatched_df = aggregate(order_lines, SKU_KEY, agg_exprs).join(
        catalog.selectExpr(*SKU_KEY).distinct(), SKU_KEY, "left_anti"
    )
    flagged_df = lookup_join(
        unmatched_df,
        catalog.selectExpr(ITEM, "true AS listed").distinct(),
        [ITEM],
        catalog_row_count,
    )
    return flagged_df.selectExpr(
        *SKU_KEY, *agg_exprs, "listed IS NOT NULL AS item_listed"
    )


def summarize_raw_item_codes(orders: DataFrame) -> DataFrame:
    """Count the valid order lines and distinct raw item codes per SKU, with the minimum code as an example."""
    order_lines = clean_orders(
        orders.selectExpr("*", f"{ITEM} AS spelling"), keep=["spelling"]
    )
    agg_exprs = {
        LINE_COUNT: f"sum({LINE_COUNT})",
        "spellings": "count(*)",
        "first_spelling": "min(spelling)",
    }
    return aggregate(
        aggregate(order_lines, [*SKU_KEY, "spelling"], {LINE_COUNT: "count(*)"}),
        SKU_KEY,
        agg_exprs,
    )


def build_order_calendar(orders: DataFrame) -> DataFrame:
    """Return one row per order date with every week and month numbering scheme, to show where they diverge."""
    dates_df = with_columns_no_pushdown(
        orders.select("order_date"),
        {"order_day": parse_time(col("order_date")).cast("date")},
    )
    day = col("order_day")
    period_cols = {
        "calendar_year": year(day),
        "calendar_month": month(day),
        "iso_week": weekofyear(day),
        WEEK: week_number(day),
        "continuous_week": continuous_week(day),
        "month_index": month_index(day),
    }
    daily_counts = aggregate(
        dates_df.na.drop(), ["order_day"], {LINE_COUNT: "count(*)"}
    )
    return daily_counts.withColumns(period_cols).selectExpr(
        "order_day", *period_cols, LINE_COUNT
    )
