"""Delivery lead times: actuals from goods receipts and planned values from the lookup table.

Lead times are whole days between valid timestamps, so each group has a bounded number of distinct
values regardless of its receipt count. All statistics are computed from a histogram of those values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.expressions import double, stack_sql
from shelfcast.functions.parsing import (
    parse_code,
    parse_integer,
    parse_text,
    parse_time,
)
from shelfcast.functions.periods import seconds_between, whole_days
from shelfcast.names import DELIVERY, FORECAST, MANUFACTURER, ROUTE_KEY, WAREHOUSE, WEEK
from shelfcast.operators.cleaning import delivery_entries, prefilter_by_months
from shelfcast.operators.columns import aggregate, with_columns_no_pushdown
from shelfcast.operators.joins import lookup_join
from shelfcast.session import materialize_and_observe
from shelfcast.settings import ArrivalMonths

# The raw string columns that identify a receipt's route.
ROUTE_STRING_COLUMNS = ["fabricator_name", MANUFACTURER, "warehouse_name", WAREHOUSE]
TIMESTAMP_COLUMNS = ["reserved_at", "received_at"]
STATISTIC_TYPES = {
    "receipts": "bigint",
    "percentile_50": "double",
    "percentile_90": "double",
    "max_days": "int",
    "min_days": "int",
    "mean_days": "double",
}
_MEAN_DAYS = f"sum({DELIVERY} * frequency) / sum(frequency)"


def aggregate_planned_routes(delivery_times_df: DataFrame) -> DataFrame:
    """Aggregate the lookup table to one row per route, with its mean lead time and row count (`entries`)."""
    return aggregate(
        delivery_entries(delivery_times_df),
        ROUTE_KEY,
        {DELIVERY: f"avg({DELIVERY})", "entries": "count(*)"},
    )


@dataclass(frozen=True)
class PlannedLeadTimes:
    """Planned lead times, stored as one warehouse-to-days map per manufacturer.

    `routes` is the number of planned routes. Other routes use `fallback`, the mean over all lookup table entries.
    """

    by_manufacturer: DataFrame
    routes: int
    fallback: float

    @classmethod
    def of(cls, delivery_times_df: DataFrame) -> "PlannedLeadTimes":
        aggs = {
            "planned": f"map_from_entries(collect_list(struct({WAREHOUSE}, {DELIVERY})))",
            "entries": "sum(entries)",
            "total": f"sum({DELIVERY} * entries)",
        }
        planned_df = aggregate(
            aggregate_planned_routes(delivery_times_df), [MANUFACTURER], aggs
        )
        planned_df, (route_count, mean_days) = materialize_and_observe(
            planned_df, "array(sum(size(planned)), sum(total) / sum(entries))"
        )
        return cls(
            planned_df.selectExpr(MANUFACTURER, "planned"),
            int(route_count or 0),
            mean_days or 0.0,
        )

    def join_to(self, df: DataFrame) -> DataFrame:
        """Join the `planned` map required by `days` onto `df` by manufacturer."""
        return lookup_join(df, self.by_manufacturer, [MANUFACTURER], self.routes)

    @property
    def days(self) -> str:
        """SQL expression for the planned lead time. Requires the output of `join_to` with a warehouse column."""
        return f"coalesce(planned[{WAREHOUSE}], {double(self.fallback)})"


def parse_receipt_times(receipts_df: DataFrame) -> DataFrame:
    """Parse both timestamps of each receipt and add its lead time in seconds and days (null if either is invalid)."""
    parsed_df = _with_lead_time(
        with_columns_no_pushdown(
            receipts_df, {name: parse_time(col(name)) for name in TIMESTAMP_COLUMNS}
        )
    )
    return parsed_df.withColumns(
        {name: parse_text(col(name)) for name in ROUTE_STRING_COLUMNS}
    )


def filter_valid_receipts(
    receipts_df: DataFrame, prefilter_months: ArrivalMonths | None = None
) -> DataFrame:
    """Return the raw or loaded receipts with valid timestamps and IDs, parsing warehouse and manufacturer as numbers.

    If `prefilter_months` is given, most raw receipts from other months are dropped before parsing.
    """
    receipts_df = (
        prefilter_by_months(receipts_df, "received_at", prefilter_months.each())
        if prefilter_months
        else receipts_df
    )
    parsed_columns = {
        name: parse_time(col(name))
        for name, dtype in receipts_df.dtypes
        if name in TIMESTAMP_COLUMNS and dtype == "string"
    }
    parsed_columns |= {
        WAREHOUSE: parse_code(col(WAREHOUSE)),
        MANUFACTURER: parse_integer(col(MANUFACTURER)),
    }
    return _with_lead_time(
        with_columns_no_pushdown(
            receipts_df.selectExpr(*ROUTE_KEY, *TIMESTAMP_COLUMNS), parsed_columns
        ).na.drop()
    )


def _with_lead_time(receipts_df: DataFrame) -> DataFrame:
    seconds = seconds_between(*map(col, TIMESTAMP_COLUMNS))
    return receipts_df.withColumns(
        {"difference_seconds": seconds, DELIVERY: whole_days(seconds)}
    )


def arrived_in_months_sql(months: ArrivalMonths) -> str:
    """Return a SQL predicate matching receipts that arrived in the given months."""
    return f"(received_at >= TIMESTAMP_NTZ '{months.start}' AND received_at < TIMESTAMP_NTZ '{months.end}')"


def build_lead_time_histogram(receipts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count receipts (`frequency`) per key and lead time."""
    return aggregate(receipts_df, [*keys, DELIVERY], {"frequency": "count(*)"})


def lead_time_aggregates(percents: Sequence[int] = (50, 90)) -> dict[str, str]:
    """Return SQL aggregates over `build_lead_time_histogram` rows: count, exact percentiles, and max, min and mean days."""
    fractions = ", ".join(double(percent / 100) for percent in percents)
    percentiles_expr = f"percentile({DELIVERY}, array({fractions}), frequency)"
    return {
        "receipts": "sum(frequency)",
        **{
            f"percentile_{percent}": f"{percentiles_expr}[{index}]"
            for index, percent in enumerate(percents)
        },
        "max_days": f"max({DELIVERY})",
        "min_days": f"min({DELIVERY})",
        "mean_days": _MEAN_DAYS,
    }


def compute_lead_time_statistics(
    receipts_df: DataFrame, keys: Sequence[str], percents: Sequence[int] = (50, 90)
) -> DataFrame:
    return aggregate(
        build_lead_time_histogram(receipts_df, keys),
        keys,
        lead_time_aggregates(percents),
    )


def compute_rolling_statistics(
    receipts_df: DataFrame, window_months: int = 3
) -> DataFrame:
    """Compute statistics over the trailing `window_months` months (inclusive) for each route and month with a receipt."""
    histogram_df = build_lead_time_histogram(
        receipts_df.selectExpr("*", "trunc(received_at, 'month') AS month"),
        [*ROUTE_KEY, "month"],
    )
    exploded_df = histogram_df.selectExpr(
        "*", f"explode(sequence(0, {window_months - 1})) AS age"
    )
    windowed_df = exploded_df.selectExpr("*", "add_months(month, age) AS report_month")
    stats_df = aggregate(
        windowed_df,
        [*ROUTE_KEY, "report_month"],
        lead_time_aggregates() | {"least_age": "min(age)"},
    )
    return stats_df.where("least_age = 0").drop("least_age")


def compute_segment_percentiles(receipts_df: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile lead time per manufacturer, per warehouse and overall.

    The lead time histogram has a bounded size, like a quantile sketch, but gives exact results.
    """
    segment_exprs = [
        f"'fabricator', {MANUFACTURER}",
        f"'warehouse', {WAREHOUSE}",
        "'all', 0L",
    ]
    keys = ["segment", "segment_id"]
    stats_df = compute_lead_time_statistics(
        receipts_df.selectExpr(DELIVERY, stack_sql(segment_exprs, *keys)), keys
    )
    return stats_df.drop("max_days", "min_days", "mean_days")


def compare_to_plan(receipts_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Return the planned days, actual mean days and late receipt count for each route with a plan or receipts."""
    planned_df = routes_df.selectExpr(*ROUTE_KEY, f"{DELIVERY} AS planned_days")
    aggs = {
        "receipts": "coalesce(sum(frequency), 0)",
        "mean_days": _MEAN_DAYS,
        "late_receipts": f"if(planned_days IS NULL, NULL, sum(if({DELIVERY} > planned_days, frequency, 0)))",
    }
    return aggregate(
        build_lead_time_histogram(receipts_df, ROUTE_KEY).join(
            planned_df, ROUTE_KEY, "full"
        ),
        [*ROUTE_KEY, "planned_days"],
        aggs,
    )


def compute_lead_time_demand(
    forecasts_df: DataFrame, lead_times: PlannedLeadTimes
) -> DataFrame:
    """Compute the expected demand during the planned lead time for each warehouse, manufacturer and week.

    `forecasts_df` has one row per cell, including its manufacturer. Negative forecasts and lead times are clipped to 0.
    """
    aggs = {"skus": "count(*)", "weekly_forecast": f"sum(greatest({FORECAST}, 0))"}
    route_totals_df = aggregate(forecasts_df, [*ROUTE_KEY, WEEK], aggs)
    joined_df = lead_times.join_to(route_totals_df).selectExpr(
        *route_totals_df.columns, f"{lead_times.days} AS {DELIVERY}"
    )
    return joined_df.selectExpr(
        "*", f"weekly_forecast * greatest({DELIVERY}, 0) / 7 AS lead_time_demand"
    )
