"""Aggregate order lines into weekly demand and compute weekly statistics per SKU, warehouse and category."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.expressions import stack_sql
from shelfcast.names import (
    CATALOG_ATTRIBUTES,
    CELL,
    DEMAND_COLUMNS,
    ENCODING_KEYS,
    ITEM,
    LINE_COUNT,
    PACKED_SKU,
    PRICE,
    QUANTITY,
    SKU_KEY,
    VARIANT,
    WEEK,
)
from shelfcast.operators.columns import aggregate
from shelfcast.operators.joins import Sampler, lookup_join, can_broadcast
from shelfcast.operators.outliers import below_cap_sql
from shelfcast.session import materialize_and_observe
from shelfcast.settings import OutlierCaps

_MEAN_LINE_PRICE = f"sum({PRICE} * {LINE_COUNT}) / sum({LINE_COUNT})"
# Mean price, total quantity and mean quantity of order lines, expressed as aggregates over cell totals.
LINE_MEASURES = {
    "avg_item_price": _MEAN_LINE_PRICE,
    "sum_item_cnt_day": f"sum({QUANTITY})",
    "avg_item_cnt_day": f"sum({QUANTITY}) / sum({LINE_COUNT})",
}


def enrich_orders(
    lines_df: DataFrame,
    catalog_df: DataFrame,
    catalog_row_count: int,
    sampler: Sampler | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Add price, manufacturer and category to every order line. SKUs missing from the catalog get zeros.

    `catalog_df` has one row per SKU and at most `catalog_row_count` rows. See `lookup_join` for the other arguments.
    """
    return _fill_missing_catalog_values(
        lookup_join(
            lines_df,
            catalog_df,
            SKU_KEY,
            catalog_row_count,
            "left",
            sampler,
            from_files,
        ),
        lines_df.columns,
    )


def join_catalog(totals_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add price, manufacturer and category to aggregated rows. Each SKU has few of them, so the join is not skewed."""
    return _fill_missing_catalog_values(
        totals_df.join(catalog_df, SKU_KEY, "left"), totals_df.columns
    )


def _fill_missing_catalog_values(
    joined_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return joined_df.selectExpr(
        *columns, *[f"coalesce({name}, 0) AS {name}" for name in CATALOG_ATTRIBUTES]
    )


def aggregate_cell_totals(lines_df: DataFrame) -> DataFrame:
    """Compute the total quantity and line count of every cell that has order lines."""
    return aggregate(
        lines_df, CELL, {QUANTITY: f"sum({QUANTITY})", LINE_COUNT: "count(*)"}
    )


def count_lines_by_quantity(lines_df: DataFrame) -> DataFrame:
    """Count order lines per SKU and quantity, which is all the detail the outlier rules need."""
    return aggregate(lines_df, [*SKU_KEY, QUANTITY], {LINE_COUNT: "count(*)"})


def weekly_demand(
    lines_df: DataFrame,
    catalog_df: DataFrame,
    caps: OutlierCaps = OutlierCaps(),
    untrimmed_week: int | None = None,
) -> DataFrame:
    """Aggregate the order lines within the outlier caps into cell totals and add their catalog attributes.

    Each SKU has a single price, so it equals the mean price of a cell's lines and the price cap keeps
    or drops entire cells. The lines can therefore be aggregated before the catalog join, which avoids
    skew from best-selling SKUs. Lines in `untrimmed_week` are exempt from the caps.
    """
    is_exempt = "false" if untrimmed_week is None else f"{WEEK} = {untrimmed_week}"
    cells_df = aggregate_cell_totals(
        lines_df.where(f"{below_cap_sql(QUANTITY, caps.quantity)} OR {is_exempt}")
    )
    return join_catalog(cells_df, catalog_df).where(
        f"{below_cap_sql(PRICE, caps.price)} OR {is_exempt}"
    )


def aggregate_batch_demand(
    lines_df: DataFrame,
    catalog_df: DataFrame,
    catalog_row_count: int,
    caps: OutlierCaps,
) -> DataFrame:
    """Aggregate weekly demand for a small batch. A catalog too large to broadcast is first filtered to the batch's SKUs."""
    if can_broadcast(catalog_df, catalog_row_count):
        return weekly_demand(lines_df, catalog_df.hint("broadcast"), caps)
    cells_df, cell_count = materialize_and_observe(
        aggregate_cell_totals(lines_df.where(below_cap_sql(QUANTITY, caps.quantity)))
    )
    batch_catalog_df = lookup_join(
        catalog_df, cells_df.select(*SKU_KEY).distinct(), SKU_KEY, cell_count, "inner"
    )
    return join_catalog(cells_df, batch_catalog_df).where(
        below_cap_sql(PRICE, caps.price)
    )


def add_demand(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge stored and new demand, summing the totals and weighting mean prices by line count."""
    combined_df = stored.selectExpr(*DEMAND_COLUMNS).union(
        new.selectExpr(*DEMAND_COLUMNS)
    )
    return aggregate(
        combined_df,
        CELL,
        {
            QUANTITY: f"sum({QUANTITY})",
            PRICE: _MEAN_LINE_PRICE,
            LINE_COUNT: f"sum({LINE_COUNT})",
        },
    )


def compute_mean_encodings(
    demand_df: DataFrame,
    keys: Sequence[str] = ENCODING_KEYS,
    aggs: Mapping[str, str] = LINE_MEASURES,
) -> DataFrame:
    """Compute mean encodings, with one row per week, `key_name` and key value (`key_id`, plus `variant_id` for SKUs).

    `aggs` maps output names to SQL aggregates over `weekly_demand` rows. All keys share a single shuffle.
    """
    key_exprs = [
        f"'{key}', {ITEM}, {VARIANT}" if key == PACKED_SKU else f"'{key}', {key}, 0L"
        for key in keys
    ]
    stacked_df = demand_df.selectExpr(
        "*", stack_sql(key_exprs, "key_name", "key_id", "variant_id")
    )
    return aggregate(stacked_df, [WEEK, "key_name", "key_id", "variant_id"], aggs)
