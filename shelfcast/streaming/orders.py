"""Streaming jobs that process incoming orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.expressions import stack_sql
from shelfcast.functions.periods import Calendar
from shelfcast.names import (
    ACTUAL,
    CELL,
    LINE_COUNT,
    QUANTITY,
    SERIES_KEY,
    WEEK,
    lag_name,
    lag_names,
)
from shelfcast.operators.accuracy import (
    aggregate_actuals,
    score_forecasts,
    compute_warehouse_errors,
    get_forecast_week_range,
)
from shelfcast.operators.cleaning import clean_orders
from shelfcast.operators.columns import aggregate
from shelfcast.operators.demand import add_demand, aggregate_batch_demand
from shelfcast.operators.splits import week_range_condition
from shelfcast.plans.loading import order_feed, order_file_accounts
from shelfcast.plans.refresh import unreflected
from shelfcast.session import materialize, materialize_and_observe
from shelfcast.settings import LAGS, OutlierCaps
from shelfcast.sources.growing import KeyedTable
from shelfcast.sources.schemas import CELL_KEY, WEEKLY_DEMAND
from shelfcast.sources.stored import StoredTable
from shelfcast.streaming.base import StreamJob, merge_batch


class OrderIngestJob(StreamJob):
    """Ingests each line of the order exports exactly once. The result is a per-file load summary."""

    def __init__(
        self, spark: SparkSession, folder: str, calendar: Calendar = Calendar()
    ) -> None:
        super().__init__(folder)
        self._spark = spark
        self._feed = order_feed(calendar)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._feed.load(batch_df, self.folder)

    def result(self) -> DataFrame:
        return order_file_accounts(self._spark, self.folder)


class WeeklyDemandJob(StreamJob):
    """Maintains weekly demand per series from raw order lines, applying a static cleaned catalog's prices and outlier caps."""

    def __init__(
        self,
        folder: str,
        catalog_df: DataFrame,
        caps: OutlierCaps = OutlierCaps(),
        calendar: Calendar = Calendar(),
    ) -> None:
        super().__init__(folder)
        spark = catalog_df.sparkSession
        self.table = StoredTable(
            spark, f"{folder}/cells", WEEKLY_DEMAND, partition_by=WEEK, clustered=True
        )
        self._catalog, self._catalog_rows = materialize_and_observe(catalog_df)
        self._caps = caps
        self._calendar = calendar

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_df = clean_orders(batch_df, calendar=self._calendar)
        demand_df = aggregate_batch_demand(
            orders_df, self._catalog, self._catalog_rows, self._caps
        )
        merge_batch(self.table, batch_id, demand_df, add_demand)

    def result(self) -> DataFrame:
        return self.table.read()


class SeriesLagsJob(StreamJob):
    """Maintains each series' quantity lag features for `next_week`, the week after its latest order line.

    `next_week` never decreases, so only the last few weeks are stored per series, even with late data.
    """

    def __init__(
        self,
        folder: str,
        catalog_df: DataFrame,
        caps: OutlierCaps = OutlierCaps(),
        lags: Sequence[int] = LAGS,
        calendar: Calendar = Calendar(),
    ) -> None:
        super().__init__(folder)
        self._recent = {lag: lag_name(QUANTITY, lag) for lag in range(1, max(lags) + 1)}
        schema = {
            **dict.fromkeys(SERIES_KEY, "bigint"),
            "next_week": "int",
            **dict.fromkeys(self._recent.values(), "double"),
            LINE_COUNT: "bigint",
        }
        self.table = KeyedTable(
            catalog_df.sparkSession, f"{folder}/series", schema, SERIES_KEY
        )
        self._catalog, self._catalog_rows = materialize_and_observe(catalog_df)
        self._caps = caps
        self._calendar = calendar
        self._lags = lags

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_df = clean_orders(batch_df, calendar=self._calendar)
        demand_df = aggregate_batch_demand(
            orders_df, self._catalog, self._catalog_rows, self._caps
        )
        merge_batch(
            self.table,
            batch_id,
            demand_df.selectExpr(*CELL, QUANTITY, LINE_COUNT),
            self._advance,
        )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            *SERIES_KEY, "next_week", *lag_names(self._lags, [QUANTITY]), LINE_COUNT
        )

    def _advance(self, stored: DataFrame, demand_df: DataFrame) -> DataFrame:
        # Unpivot each stored row into one row per lag week, assigning the full line count to the latest week.
        week_exprs = [
            f"next_week - {lag}, {name}, {LINE_COUNT if lag == 1 else '0L'}"
            for lag, name in self._recent.items()
        ]
        history_df = stored.selectExpr(
            *SERIES_KEY, stack_sql(week_exprs, WEEK, QUANTITY, LINE_COUNT)
        )
        next_week_expr = (
            f"max({WEEK}) OVER (PARTITION BY {', '.join(SERIES_KEY)}) + 1 AS next_week"
        )
        lag_aggregates = {
            name: f"sum(if({WEEK} = next_week - {lag}, {QUANTITY}, 0))"
            for lag, name in self._recent.items()
        }
        combined_df = history_df.unionByName(demand_df).selectExpr("*", next_week_expr)
        return aggregate(
            combined_df,
            [*SERIES_KEY, "next_week"],
            {**lag_aggregates, LINE_COUNT: f"sum({LINE_COUNT})"},
        )


class ForecastErrorsJob(StreamJob):
    """Maintains errors per model, week and warehouse for a static set of current forecasts as orders arrive.

    Errors are not additive across order lines, so the actuals per series and week are also stored,
    and a week is rescored whenever its actuals change.
    """

    def __init__(
        self, folder: str, forecasts_df: DataFrame, calendar: Calendar = Calendar()
    ) -> None:
        super().__init__(folder)
        spark = forecasts_df.sparkSession
        totals_schema = {**CELL_KEY, ACTUAL: "double"}
        self.totals = StoredTable(
            spark, f"{folder}/totals", totals_schema, partition_by=WEEK, clustered=True
        )
        self.scores = StoredTable(spark, f"{folder}/scores", partition_by=WEEK)
        self._forecasts = materialize(forecasts_df)
        self._weeks = get_forecast_week_range(self._forecasts)
        self._calendar = calendar

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(
            self.totals,
            batch_id,
            aggregate_actuals(batch_df, self._weeks, self._calendar),
            _merge_totals,
        )
        pending_changes, commit_metadata = unreflected(self.scores, self.totals)
        if not self.scores.exists():
            self.scores.replace(
                compute_warehouse_errors(
                    score_forecasts(self._forecasts, self.totals.read())
                ),
                commit_metadata,
            )
        elif pending_changes.folders:
            forecasts_df = self._forecasts.where(
                week_range_condition(pending_changes.partitions)
            )
            scored_df = score_forecasts(
                forecasts_df, self.totals.read(version=pending_changes)
            )
            self.scores.replace_partitions(
                compute_warehouse_errors(scored_df), commit_metadata
            )

    def result(self) -> DataFrame:
        return self.scores.read()


def _merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    return aggregate(stored.unionByName(new), CELL, {ACTUAL: f"sum({ACTUAL})"})
