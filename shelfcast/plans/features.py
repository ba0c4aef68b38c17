"""Feature pipeline that builds training and scoring data from raw orders, the catalogue and lead times."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shelfcast import __version__
from shelfcast.functions.expressions import double
from shelfcast.names import (
    CELL,
    ENCODING_COLUMNS,
    PANEL_COLUMNS,
    QUANTITY,
    SKU_KEY,
    SPLIT,
    TEST,
    TRAIN,
    VALIDATION,
    WAREHOUSE,
    WEEK,
    feature_names,
    lag_name,
    lag_names,
)
from shelfcast.operators.cleaning import (
    clean_catalog,
    clean_orders,
    prefilter_orders_by_weeks,
)
from shelfcast.operators.demand import (
    enrich_orders,
    count_lines_by_quantity,
    weekly_demand,
)
from shelfcast.operators.imputation import (
    build_imputation_report,
    resolve_fill_values,
    get_columns_for_method,
)
from shelfcast.operators.lead_times import PlannedLeadTimes
from shelfcast.operators.narrowing import downcast_to_fit
from shelfcast.operators.outliers import compute_quantile_caps, within_caps_sql
from shelfcast.operators.panel import Panel
from shelfcast.operators.percentiles import ValueCounts
from shelfcast.operators.splits import (
    drop_leaks,
    week_range_condition,
    require_same_features,
    assign_split,
)
from shelfcast.session import materialize
from shelfcast.settings import OutlierCaps, FeatureSettings
from shelfcast.sources.schemas import PANEL_CELLS
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import Tables

FORECAST_INPUTS = ("order_log", "item_catalog", "delivery_times")


@dataclass(frozen=True)
class Features:
    """Feature engineering stages from raw tables to model input. Each reads only the tables and weeks it needs.

    The history covers every week before the holdout week, with outliers removed. The holdout week
    keeps its outliers, because forecasts are evaluated against actual orders.
    """

    tables: Tables
    settings: FeatureSettings = FeatureSettings()

    @property
    def names(self) -> list[str]:
        return feature_names(self.settings.lags)

    @property
    def holdout(self) -> int:
        return self.settings.weeks.holdout

    @property
    def in_history(self) -> str:
        return f"{WEEK} < {self.holdout}"

    @property
    def in_holdout(self) -> str:
        return f"{WEEK} = {self.holdout}"

    @cached_property
    def lines(self) -> DataFrame:
        return self._cleaned(self.tables["order_log"])

    @cached_property
    def catalog(self) -> DataFrame:
        return clean_catalog(self.tables["item_catalog"])

    @cached_property
    def catalog_rows(self) -> int:
        return self.tables["item_catalog"].count()

    @cached_property
    def lead_times(self) -> PlannedLeadTimes:
        return PlannedLeadTimes.of(self.tables["delivery_times"])

    @cached_property
    def caps(self) -> OutlierCaps:
        outlier_rule = self.settings.outliers
        return (
            outlier_rule
            if isinstance(outlier_rule, OutlierCaps)
            else compute_quantile_caps(self.history_counts, outlier_rule)
        )

    @cached_property
    def history_counts(self) -> DataFrame:
        """Historical order line counts by SKU and quantity, before outlier removal, with catalogue attributes."""
        counts_df = count_lines_by_quantity(self.lines.where(self.in_history))
        return materialize(
            enrich_orders(
                counts_df, self.catalog, self.catalog_rows, self._sampled_lines
            )
        )

    def source(self) -> str | None:
        """Return a fingerprint of the inputs, settings and package version, or None if an input's state is unknown."""
        fingerprint = self.tables.fingerprint(*FORECAST_INPUTS)
        return fingerprint and f"{__version__} {fingerprint} {self.settings}"

    def priced_lines(self) -> DataFrame:
        """Return the order lines of all weeks, enriched with catalogue attributes."""
        is_file_backed = "order_log" not in self.tables.given
        return enrich_orders(
            self.lines,
            self.catalog,
            self.catalog_rows,
            self._sampled_lines,
            is_file_backed,
        )

    def history_lines(self) -> DataFrame:
        return self.priced_lines().where(self.in_history)

    def trimmed_lines(self) -> DataFrame:
        return self.history_lines().where(within_caps_sql(self.caps))

    def demand(self, weeks: Sequence[int] | None = None) -> DataFrame:
        """Aggregate weekly demand for the full history, or for a short list of `weeks`."""
        if weeks is None:
            return self._demand(self.lines.where(self.in_history))
        prefiltered_df = self._cleaned(
            prefilter_orders_by_weeks(
                self.tables["order_log"], weeks, self.settings.calendar
            )
        )
        return self._demand(prefiltered_df.where(week_range_condition(weeks)))

    def lagged_panel(self, demand_df: DataFrame | None = None) -> Panel:
        """Build a panel with encodings and lags from `demand_df`, which defaults to historical demand."""
        return Panel.of(
            self.demand() if demand_df is None else demand_df,
            self.settings.lags,
            encoded=True,
        )

    def quantity_lags(self, lags: Sequence[int]) -> DataFrame:
        """Return the history panel with its split and quantity lags only, filling missing lags with 0."""
        return assign_split(
            Panel.of(self.demand(), lags).cells(fill=_quantity_lag_zero_fills(lags)),
            self.settings.weeks,
        )

    def lag_report(self, columns: Sequence[str]) -> DataFrame:
        """Report the null counts and fill values of the given lag columns over the history."""
        panel = self.lagged_panel()
        value_counts = ValueCounts.of(
            panel.lag_values(columns), ["column_name"], frequency="frequency"
        )
        return build_imputation_report(value_counts, columns, panel.cells().count())

    def training_features(self) -> DataFrame:
        """Return the history panel with lead times, encodings and imputed lags."""
        return self._filled(self.lagged_panel())

    def holdout_actuals(self) -> DataFrame:
        """Return the holdout week's panel with actual demand."""
        return Panel.of(self.demand([self.holdout])).cells(self.lead_times)

    def holdout_features(self) -> DataFrame:
        """Return the holdout week's panel with imputed lags, excluding the label and its derived encodings."""
        panel = self.lagged_panel(self.demand([self.holdout, *self._lagged_weeks]))
        return _drop_label_columns(self._filled(panel.where(self.in_holdout)))

    def coming_week(self) -> DataFrame:
        """Build holdout-week features for the previous week's series, without using any holdout-week orders."""
        panel = self._carried_forward(
            self.demand([self.holdout - 1, *self._lagged_weeks])
        )
        return self._as_stored(
            drop_leaks(_drop_label_columns(self._filled(panel.where(self.in_holdout))))
        )

    def spot_check(
        self, series_key: Mapping[str, int], weeks: Sequence[int]
    ) -> DataFrame:
        """Return one series' rows for the given history weeks, each with the `holdout_lag` that refers to that week."""
        lags = self.settings.lags
        sku_filter = " AND ".join(f"{name} = {series_key[name]}" for name in SKU_KEY)
        panel = Panel.of(
            self.demand([*weeks, self.holdout]), lags, only_skus=sku_filter
        )
        series_df = panel.cells(self.lead_times, _quantity_lag_zero_fills(lags)).where(
            col(WAREHOUSE) == series_key[WAREHOUSE]
        )
        series_window = f"OVER (PARTITION BY {', '.join(series_key)})"
        when_clauses = [
            f"WHEN {self.holdout - lag} THEN max(if({self.in_holdout}, {lag_name(QUANTITY, lag)}, NULL)) {series_window}"
            for lag in lags
        ]
        return series_df.selectExpr(
            *PANEL_COLUMNS, f"CASE {WEEK} {' '.join(when_clauses)} END AS holdout_lag"
        ).where(self.in_history)

    @cached_property
    def all_weeks(self) -> DataFrame:
        """The `training_features` rows plus the equivalent holdout-week rows, built in one pass over the orders."""
        self.tables.check(*FORECAST_INPUTS)
        return self._filled(
            self.lagged_panel(
                self._demand(self.lines.where(f"{WEEK} <= {self.holdout}"))
            )
        )

    def history_and_holdout(self) -> tuple[DataFrame, DataFrame]:
        """Split `all_weeks` into the rows of `training_features` and `holdout_features`."""
        return self.all_weeks.where(self.in_history), _drop_label_columns(
            self.all_weeks.where(self.in_holdout)
        )

    def modelled_cells(self) -> DataFrame:
        """Return the train, validation and test rows of `all_weeks` at full precision, including the test labels."""
        return self._modelled(self.all_weeks)

    def model_rows(self) -> DataFrame:
        """Return the train, validation and test rows with their features and label. The test label is null."""
        return self._for_models(self.modelled_cells())

    def rows_in_service(self) -> DataFrame:
        """Return `model_rows` with the `coming_week` rows as the test split, built in one pass over the orders."""
        return self._for_models(
            self._modelled(self._filled(self._carried_forward(self.demand())))
        )

    def _modelled(self, panel_df: DataFrame) -> DataFrame:
        weeks = self.settings.weeks
        week_filter = f"{WEEK} BETWEEN {weeks.first_train} AND {weeks.last_labelled} OR {self.in_holdout}"
        return assign_split(panel_df.where(week_filter), weeks)

    def _for_models(self, panel_df: DataFrame) -> DataFrame:
        label_expr = f"if({self.in_holdout}, NULL, {QUANTITY}) AS {QUANTITY}"
        non_key_features = [name for name in self.names if name not in CELL]
        return self._as_stored(
            panel_df.selectExpr(SPLIT, *CELL, label_expr, *non_key_features)
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return downcast_to_fit(df) if self.settings.narrow else df

    def _carried_forward(self, demand_df: DataFrame) -> Panel:
        """Build a panel from known demand, carrying the previous week's rows forward into the holdout week."""
        week_expr = f"explode(if({WEEK} = {self.holdout - 1}, array({WEEK}, {self.holdout}), array({WEEK})))"
        return self.lagged_panel(demand_df.withColumn(WEEK, expr(week_expr)))

    def _cleaned(self, orders_df: DataFrame) -> DataFrame:
        return clean_orders(
            orders_df, self.settings.incomplete_orders, calendar=self.settings.calendar
        )

    def _demand(self, order_lines_df: DataFrame) -> DataFrame:
        return weekly_demand(
            order_lines_df, self.catalog, self.caps, untrimmed_week=self.holdout
        )

    def _sampled_lines(self) -> DataFrame:
        """Sample 1% of the order lines before parsing, which is enough to identify the best-selling SKUs."""
        return self._cleaned(self.tables["order_log"].sample(0.01, seed=0))

    def _filled(self, panel: Panel) -> DataFrame:
        """Return the panel rows with imputed lags. Medians are computed separately for history and holdout."""
        lag_columns = lag_names(self.settings.lags)
        fill_rules = self.settings.fill_rules
        medians = {False: {}, True: {}}
        if median_columns := get_columns_for_method("median", lag_columns, fill_rules):
            lag_values_df = panel.lag_values(median_columns).selectExpr(
                "*", f"{self.in_holdout} AS is_holdout"
            )
            value_counts = ValueCounts.of(
                lag_values_df, ["is_holdout", "column_name"], frequency="frequency"
            )
            for row in value_counts.summary({"median": 0.5}).collect():
                medians[row.is_holdout][row.column_name] = row.median
        history_fills, holdout_fills = (
            resolve_fill_values(lag_columns, fill_rules, medians[is_holdout])
            for is_holdout in (False, True)
        )
        fill_exprs = {
            name: f"if({self.in_holdout}, {double(holdout_fills[name])}, {double(history_fills[name])})"
            for name in history_fills
        }
        return panel.cells(self.lead_times, fill_exprs)

    @property
    def _lagged_weeks(self) -> list[int]:
        return [self.holdout - lag for lag in self.settings.lags]


def _quantity_lag_zero_fills(lags: Sequence[int]) -> dict[str, str]:
    return dict.fromkeys(lag_names(lags, [QUANTITY]), double(0))


def _drop_label_columns(panel_df: DataFrame) -> DataFrame:
    """Drop the current week's quantity and the encodings derived from it."""
    return panel_df.drop(QUANTITY, *ENCODING_COLUMNS)


def get_snapshot_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the feature snapshot table, partitioned by split so that each split can be read independently."""
    return StoredTable(
        spark,
        f"{output}/snapshot",
        partition_by=SPLIT,
        partition_values=(TRAIN, VALIDATION, TEST),
    )


def write_snapshot(
    pipeline: Features, output: str, metadata: Mapping[str, Any] | None = None
) -> StoredTable:
    """Validate the inputs, build the model input and overwrite the snapshot under `output`."""
    require_same_features(*map(drop_leaks, pipeline.history_and_holdout()))
    return get_snapshot_table(pipeline.tables.spark, output).replace(
        pipeline.model_rows(), metadata
    )


def get_actuals_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of holdout-week actuals, stored as CSV files with a header."""
    return StoredTable(spark, f"{output}/actuals", PANEL_CELLS, file_format="csv")
