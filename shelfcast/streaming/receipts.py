"""Streaming job that processes incoming goods receipts."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.names import DELIVERY, ROUTE_KEY
from shelfcast.operators.columns import aggregate
from shelfcast.operators.lead_times import (
    STATISTIC_TYPES,
    build_lead_time_histogram,
    lead_time_aggregates,
    filter_valid_receipts,
)
from shelfcast.sources.growing import KeyedTable
from shelfcast.streaming.base import StreamJob, merge_batch

_ROUTE_STATS_SCHEMA = {
    **dict.fromkeys(ROUTE_KEY, "bigint"),
    **STATISTIC_TYPES,
    "days": f"array<struct<{DELIVERY}:int,frequency:bigint>>",
}


class LeadTimeStatisticsJob(StreamJob):
    """Maintains exact lead-time statistics per route, storing a histogram of lead-time days instead of raw receipts."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.table = KeyedTable(
            spark, f"{folder}/routes", _ROUTE_STATS_SCHEMA, ROUTE_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(
            self.table,
            batch_id,
            build_lead_time_histogram(filter_valid_receipts(batch_df), ROUTE_KEY),
            _merge_counts,
        )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(*ROUTE_KEY, *STATISTIC_TYPES)


def _merge_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    combined_df = (
        stored.selectExpr(*ROUTE_KEY, "inline(days)")
        .unionByName(new)
        .repartition(*ROUTE_KEY)
    )
    histogram_df = aggregate(
        combined_df, [*ROUTE_KEY, DELIVERY], {"frequency": "sum(frequency)"}
    )
    return aggregate(
        histogram_df,
        ROUTE_KEY,
        lead_time_aggregates()
        | {"days": f"collect_list(struct({DELIVERY}, frequency))"},
    )
