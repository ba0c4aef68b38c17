"""Filter returns and outlier order lines out of the order history.

The rules depend only on a line's SKU, quantity and price. Apart from the filter itself, everything
here operates on `counts_df`, where each row represents `order_lines` lines that share those three values.
"""

from pyspark.sql import DataFrame

from shelfcast.functions.expressions import double
from shelfcast.names import CATEGORY, LINE_COUNT, PRICE, QUANTITY, SKU_KEY
from shelfcast.operators.columns import aggregate
from shelfcast.operators.percentiles import ValueCounts
from shelfcast.settings import OutlierCaps, QuantileRule


def below_cap_sql(column: str, cap: float | None) -> str:
    """Return a SQL predicate matching values that are non-negative and strictly below the cap."""
    return f"({column} >= 0 AND {column} < {double(cap)})"


def within_caps_sql(caps: OutlierCaps) -> str:
    return f"({below_cap_sql(QUANTITY, caps.quantity)} AND {below_cap_sql(PRICE, caps.price)})"


def compute_quantile_caps(
    counts_df: DataFrame, rule: QuantileRule = QuantileRule()
) -> OutlierCaps:
    """Compute caps from exact quantiles. The price cap is computed over the lines that pass the quantity cap."""

    def compute_percentile(df: DataFrame, column: str, fraction: float) -> float | None:
        return (
            ValueCounts.of(df, value=column, frequency=LINE_COUNT)
            .summary({"cap": fraction})
            .collect()[0]
            .cap
        )

    quantity_percentile = compute_percentile(
        counts_df, QUANTITY, rule.quantity_fraction
    )
    if quantity_percentile is None:
        return OutlierCaps(None, None)
    quantity_cap = quantity_percentile * rule.quantity_multiple
    return OutlierCaps(
        quantity_cap,
        compute_percentile(
            counts_df.where(below_cap_sql(QUANTITY, quantity_cap)),
            PRICE,
            rule.price_fraction,
        ),
    )


def count_lines_within_caps(counts_df: DataFrame, caps: OutlierCaps) -> DataFrame:
    """Return one row with the total line count, the caps, and the number of lines remaining after each cap."""
    aggs = {
        LINE_COUNT: _count_lines_sql("true"),
        "quantity_cap": double(caps.quantity),
        "after_quantity": _count_lines_sql(below_cap_sql(QUANTITY, caps.quantity)),
        "price_cap": double(caps.price),
        "after_price": _count_lines_sql(within_caps_sql(caps)),
    }
    return aggregate(counts_df, [], aggs)


def compare_caps(
    counts_df: DataFrame, fixed_caps: OutlierCaps, quantile_caps: OutlierCaps
) -> DataFrame:
    """Compare fixed and quantile caps per category by the lines they retain and the SKUs they drop entirely."""
    line_aggs = {
        LINE_COUNT: _count_lines_sql("true"),
        "kept_fixed": _count_lines_sql(within_caps_sql(fixed_caps)),
        "kept_quantile": _count_lines_sql(within_caps_sql(quantile_caps)),
        "kept_both": _count_lines_sql(
            f"{within_caps_sql(fixed_caps)} AND {within_caps_sql(quantile_caps)}"
        ),
    }
    sku_aggs = {
        "skus": "count(*)",
        "skus_lost_fixed": "count_if(kept_fixed = 0)",
        "skus_lost_quantile": "count_if(kept_quantile = 0)",
    }
    per_sku_df = aggregate(counts_df, [CATEGORY, *SKU_KEY], line_aggs)
    return aggregate(
        per_sku_df, [CATEGORY], {name: f"sum({name})" for name in line_aggs} | sku_aggs
    )


def _count_lines_sql(condition: str) -> str:
    return f"coalesce(sum({LINE_COUNT}) FILTER (WHERE {condition}), 0)"
