"""Size, sparsity and gap metrics for the weekly panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.names import (
    LINE_COUNT,
    QUANTITY,
    SERIES_KEY,
    SKU_KEY,
    SPLIT,
    WAREHOUSE,
    WEEK,
    lag_names,
)
from shelfcast.operators.columns import aggregate

_SKU_KEY_SQL = ", ".join(SKU_KEY)
_WEEK_RANGE_AGGREGATES = {"first_week": f"min({WEEK})", "last_week": f"max({WEEK})"}
# A theta sketch keeps the 2**14 smallest hashes. It is exact up to that many SKUs, with about 0.8% error beyond that.
_HLL_PRECISION = 14


def count_active_keys(demand_df: DataFrame) -> DataFrame:
    """Count the warehouses, SKUs, new SKUs and non-empty cells per week in the output of `weekly_demand`."""
    sku_window = f"OVER (PARTITION BY {_SKU_KEY_SQL} ORDER BY {WEEK})"
    cells_df = demand_df.selectExpr(
        WEEK, WAREHOUSE, f"lag({WEEK}) {sku_window} AS previous"
    )
    # Count each SKU once per week, at its first cell.
    warehouse_aggs = {
        "skus": f"count_if(NOT previous <=> {WEEK})",
        "new_skus": "count_if(previous IS NULL)",
        "cells": "count(*)",
    }
    weekly_aggs = {
        "warehouse_list": f"array_join(sort_array(collect_list({WAREHOUSE})), ',')",
        "warehouses": "count(*)",
        "skus": "sum(skus)",
        "new_skus": "sum(new_skus)",
        "grid_cells": "count(*) * sum(skus)",
        "filled_cells": "sum(cells)",
    }
    return aggregate(
        aggregate(cells_df, [WEEK, WAREHOUSE], warehouse_aggs), [WEEK], weekly_aggs
    )


def estimate_grid_size(lines_df: DataFrame) -> DataFrame:
    """Estimate each week's grid size from theta sketches of its SKUs. Only the sketches are shuffled."""
    weekly_aggs = {
        LINE_COUNT: "count(*)",
        "warehouses": f"CAST(size(collect_set({WAREHOUSE})) AS BIGINT)",
        "sketch": f"theta_sketch_agg(xxhash64({_SKU_KEY_SQL}), {_HLL_PRECISION})",
    }
    # The unpartitioned window is safe: it holds only one row per calendar week.
    cumulative_sketch = (
        f"theta_union_agg(sketch, {_HLL_PRECISION}) OVER (ORDER BY {WEEK})"
    )
    estimate_exprs = [
        "theta_sketch_estimate(sketch) AS skus",
        f"theta_sketch_estimate({cumulative_sketch}) AS skus_to_date",
    ]
    estimates_df = aggregate(lines_df, [WEEK], weekly_aggs).selectExpr(
        WEEK, LINE_COUNT, "warehouses", *estimate_exprs
    )
    return estimates_df.selectExpr("*", "warehouses * skus AS grid_cells")


def compute_series_coverage(cells_df: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Compute each series' week range, gaps and number of cells with all lags. Quantity lags must not be imputed."""
    skipped_weeks_expr = f"{WEEK} - lag({WEEK}) OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY {WEEK}) - 1 AS skipped"
    has_all_lags = " AND ".join(
        f"{name} IS NOT NULL" for name in lag_names(lags, [QUANTITY])
    )
    aggs = {
        **_WEEK_RANGE_AGGREGATES,
        "cells": "count(*)",
        "selling_weeks": f"count_if({QUANTITY} > 0)",
        "gaps": "count_if(skipped > 0)",
        "longest_gap": "coalesce(max(skipped), 0)",
        "cells_with_all_lags": f"count_if({has_all_lags})",
    }
    return aggregate(cells_df.selectExpr("*", skipped_weeks_expr), SERIES_KEY, aggs)


def compute_split_sizes(cells_df: DataFrame) -> DataFrame:
    """Compute the week range, the week, cell and series counts, and the total quantity of each split."""
    weekly_aggs = {
        "cells": "count(*)",
        "zero_cells": f"count_if({QUANTITY} = 0)",
        "quantity": f"sum({QUANTITY})",
    }
    split_aggs = {
        **_WEEK_RANGE_AGGREGATES,
        "week_count": "count(*)",
        **{name: f"sum({name})" for name in weekly_aggs},
    }
    sizes_df = aggregate(
        aggregate(cells_df, [SPLIT, WEEK], weekly_aggs), [SPLIT], split_aggs
    )
    series_counts_df = aggregate(
        cells_df.selectExpr(SPLIT, *SERIES_KEY).distinct(),
        [SPLIT],
        {"series_count": "count(*)"},
    )
    columns = [
        SPLIT,
        *_WEEK_RANGE_AGGREGATES,
        "week_count",
        "cells",
        "zero_cells",
        "series_count",
        "quantity",
    ]
    return sizes_df.join(series_counts_df, SPLIT).selectExpr(*columns)
