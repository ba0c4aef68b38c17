"""The zero-filled weekly panel: the cross product of each week's active warehouses and active SKUs.

The panel is many times larger than the underlying demand, and about 70 columns wide with lags.
However, every value in a cell except the quantity depends only on its SKU, warehouse or category
in that week. The panel is therefore stored as factor tables, on which encodings, lags and medians
are computed, and is expanded into cells only in the last step. The cells are never shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfcast.functions.expressions import split_codegen_methods, stack_sql, struct_sql
from shelfcast.names import (
    CATALOG_ATTRIBUTES,
    CATEGORY,
    CELL,
    DELIVERY,
    ENCODING_KEYS,
    ENCODING_MEASURES,
    LINE_COUNT,
    MANUFACTURER,
    PACKED_SKU,
    PRICE,
    QUANTITY,
    SKU_KEY,
    WAREHOUSE,
    WEEK,
    lag_name,
    lag_names,
)
from shelfcast.operators.columns import (
    aggregate,
    rename_non_key_columns,
    unpivot_columns,
    union_all,
)
from shelfcast.operators.demand import LINE_MEASURES, compute_mean_encodings
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.lags import with_lags
from shelfcast.operators.lead_times import PlannedLeadTimes
from shelfcast.session import materialize, materialize_and_observe


@dataclass(frozen=True)
class Panel:
    """The weekly panel in factorized form.

    `skus` has one row per week and active SKU, with a `sold` map from each ordering warehouse to its
    quantity. `groups` has one row per week and active warehouse or category, and at most `group_rows`
    rows in total. Both store their three encodings in a `stats` struct, along with its lags.
    """

    skus: DataFrame
    groups: DataFrame
    group_rows: int
    lags: Sequence[int]
    encoded: bool

    @classmethod
    def of(
        cls,
        demand_df: DataFrame,
        lags: Sequence[int] = (),
        encoded: bool = False,
        only_skus: str = "",
    ) -> "Panel":
        """Build a panel from `weekly_demand` rows, lagging the quantity and, if `encoded`, the nine encodings.

        `only_skus` is a SQL predicate. SKUs that fail it get no cells, but still contribute to warehouse statistics.
        """
        columns_to_lag = (
            ["sold", _stats_column_name(PACKED_SKU)] if encoded else ["sold"]
        )
        skus_df = materialize(
            with_lags(
                _aggregate_by_week_and_sku(demand_df.where(only_skus or "true")),
                SKU_KEY,
                columns_to_lag,
                lags,
            )
        )
        cell_demand_df = (
            demand_df
            if only_skus
            else skus_df.selectExpr(WEEK, *CATALOG_ATTRIBUTES, "inline(cells)")
        )
        keys = [WAREHOUSE, CATEGORY] if encoded else [WAREHOUSE]
        groups_df = compute_mean_encodings(
            cell_demand_df, keys, {"stats": struct_sql(LINE_MEASURES)}
        ).drop("variant_id")
        groups_df, group_row_count = materialize_and_observe(
            with_lags(groups_df, ["key_name", "key_id"], ["stats"], lags)
        )
        return cls(skus_df, groups_df, group_row_count, lags, encoded)

    def where(self, condition: str) -> "Panel":
        """Filter weeks or SKUs by a SQL predicate. Lags still include values from the filtered-out weeks."""
        return replace(self, skus=self.skus.where(condition))

    def by_sku(self) -> "Panel":
        """Repartition by SKU so that per-series operations do not shuffle the cells."""
        return replace(self, skus=self.skus.repartition(*SKU_KEY))

    def by_week(self) -> "Panel":
        """Rebalance each week into as few partitions as its size allows, for writes partitioned by week."""
        return replace(self, skus=self.skus.hint("rebalance", WEEK))

    def cells(
        self,
        lead_times: PlannedLeadTimes | None = None,
        fill: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Expand the panel to one row per cell. Cells without order lines have quantity and price 0.

        A lag exists only if both the SKU and the warehouse were active in the lagged week. Otherwise
        it takes the column's SQL value from `fill`, or null if there is none.
        """
        df = self._sku_side()
        column_exprs = {
            QUANTITY: f"coalesce(sold[{WAREHOUSE}], 0D)",
            PRICE: f"if(sold[{WAREHOUSE}] IS NULL, 0D, {PRICE})",
            MANUFACTURER: MANUFACTURER,
            CATEGORY: CATEGORY,
        }
        if lead_times:
            df, column_exprs[DELIVERY] = lead_times.join_to(df), lead_times.days
        df = lookup_join(df, self._factor(WAREHOUSE), [WEEK], self.group_rows, "inner")

        column_exprs |= self._encodings(ENCODING_KEYS)
        for lag in self.lags:
            lagged_sold = lag_name("sold", lag)
            lag_exists = f"{lagged_sold} IS NOT NULL AND {_stats_column_name(WAREHOUSE, lag)} IS NOT NULL"
            # Wrapping a single expression is enough to change codegen for the whole projection.
            zero_expr = (
                split_codegen_methods("0D")
                if self.encoded and lag == self.lags[0]
                else "0D"
            )
            quantity_lag = {
                lag_name(
                    QUANTITY, lag
                ): f"coalesce({lagged_sold}[{WAREHOUSE}], {zero_expr})"
            }
            for name, expr in (
                self._encodings(ENCODING_KEYS, lag) | quantity_lag
            ).items():
                column_exprs[name] = (
                    f"if({lag_exists}, {expr}, {(fill or {}).get(name, 'NULL')})"
                )
        return df.selectExpr(
            *CELL, *[f"{expr} AS {name}" for name, expr in column_exprs.items()]
        )

    def lag_values(self, columns: Sequence[str]) -> DataFrame:
        """Return lag column values in long format: week, `column_name`, `value` and cell count (`frequency`).

        A lagged encoding is shared by all cells of its factor row, so those cells are counted rather than
        expanded: a SKU row is weighted by the number of warehouses active in both weeks, and a warehouse
        row by the number of SKUs active in both weeks.
        """
        warehouses_df = self._factor(WAREHOUSE)
        value_dfs = [
            *self._shared_values(
                columns,
                self._sku_side(),
                [PACKED_SKU, CATEGORY],
                warehouses_df,
                WAREHOUSE,
            ),
            *self._shared_values(
                columns, warehouses_df, [WAREHOUSE], self.skus, PACKED_SKU
            ),
        ]
        if quantity_columns := [
            name for name in lag_names(self.lags, [QUANTITY]) if name in columns
        ]:
            value_dfs.append(
                unpivot_columns(self.cells(), quantity_columns, [WEEK]).selectExpr(
                    "*", "1L AS frequency"
                )
            )
        return union_all(value_dfs)

    def _shared_values(
        self,
        columns: Sequence[str],
        factor_df: DataFrame,
        keys: Sequence[str],
        other_factor_df: DataFrame,
        other_key: str,
    ) -> Iterator[DataFrame]:
        """Yield `lag_values` for the requested encodings of `keys`, if any. `factor_df` has one row per week and `keys[0]`."""
        stack_entries = [
            f"'{name}', {expr}, if({_stats_column_name(keys[0], lag)} IS NULL, 0, partners_{lag})"
            for lag in self.lags
            for name, expr in self._encodings(keys, lag).items()
            if name in columns
        ]
        if stack_entries:
            active_count_aggs = {
                f"partners_{lag}": f"count({_stats_column_name(other_key, lag)})"
                for lag in self.lags
            }
            # Safe to broadcast: the aggregate has one row per calendar week.
            weighted_df = factor_df.join(
                broadcast(aggregate(other_factor_df, [WEEK], active_count_aggs)), WEEK
            )
            yield weighted_df.selectExpr(
                WEEK, stack_sql(stack_entries, "column_name", "value", "frequency")
            )

    def _encodings(self, keys: Sequence[str], lag: int = 0) -> dict[str, str]:
        """Map each encoding column name for `keys` at the given lag to the struct field that holds it."""
        encodings = {
            f"{key}_{measure}": (key, measure)
            for key in keys
            for measure in ENCODING_MEASURES
            if self.encoded
        }
        return {
            lag_name(name, lag): f"{_stats_column_name(key, lag)}.{measure}"
            for name, (key, measure) in encodings.items()
        }

    def _sku_side(self) -> DataFrame:
        if not self.encoded:
            return self.skus
        return lookup_join(
            self.skus,
            self._factor(CATEGORY),
            [WEEK, CATEGORY],
            self.group_rows,
            "inner",
        )

    def _factor(self, key: str) -> DataFrame:
        factor_df = (
            self.groups.where(f"key_name = '{key}'")
            .drop("key_name")
            .withColumnRenamed("key_id", key)
        )
        return rename_non_key_columns(factor_df, [WEEK, key], prefix=f"{key}_")


def _stats_column_name(key: str, lag: int = 0) -> str:
    return lag_name(f"{key}_stats", lag)


def _aggregate_by_week_and_sku(demand_df: DataFrame) -> DataFrame:
    """Aggregate to one row per week and SKU. Each group holds one entry per warehouse, regardless of its line count."""
    attribute_aggs = {
        name: f"max({name})" if name in demand_df.columns else "0"
        for name in CATALOG_ATTRIBUTES
    }
    demand_aggs = {
        "cells": f"collect_list(struct({WAREHOUSE}, {QUANTITY}, {LINE_COUNT}))",
        _stats_column_name(PACKED_SKU): struct_sql(
            LINE_MEASURES | {"avg_item_price": attribute_aggs[PRICE]}
        ),
    }
    aggregated_df = aggregate(
        demand_df.repartition(*SKU_KEY), [*SKU_KEY, WEEK], attribute_aggs | demand_aggs
    )
    return aggregated_df.selectExpr(
        "*", f"map_from_arrays(cells.{WAREHOUSE}, cells.{QUANTITY}) AS sold"
    )
