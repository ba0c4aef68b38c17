"""Tests for the weekly panel, lag features and null imputation."""

import pytest

from shelfcast.errors import InputError, SettingsError
from shelfcast.functions.periods import Calendar
from shelfcast.names import ENCODING_COLUMNS, feature_names
from shelfcast.operators.coverage import estimate_grid_size
from shelfcast.operators.splits import require_same_features
from shelfcast.plans.features import Features
from shelfcast.queries.panel import approx_grid_size
from shelfcast.settings import LAGS, PRODUCTION_FILL_RULES, FeatureSettings, Weeks
from tests.shops import order
from tests.support import assert_same_rows, to_sorted_rows, run_sql

CELL_KEY_COLUMNS = "date_block_num", "warehouse_id", "item_id"
ORDERS_WITH_GAPS = [
    order(1, 1, 10, 2),
    order(1, 1, 10, 3),
    order(1, 2, 20, 4),
    order(2, 1, 10, 1),
    order(4, 1, 10, 7),
    order(4, 2, 10, 2),
]


def test_lags_use_week_number_not_row_offset(shop):
    panel_df = Features(shop(order_log=ORDERS_WITH_GAPS)).lagged_panel().cells()
    assert to_sorted_rows(
        panel_df,
        *CELL_KEY_COLUMNS,
        "item_cnt_day",
        *[f"item_cnt_day_lag_{lag}" for lag in (1, 2, 3)],
    ) == [
        (1, 1, 10, 5, None, None, None),
        (1, 1, 20, 0, None, None, None),
        (1, 2, 10, 0, None, None, None),
        (1, 2, 20, 4, None, None, None),
        (2, 1, 10, 1, 5, None, None),
        (4, 1, 10, 7, None, 1, 5),
        (4, 2, 10, 2, None, None, 0),
    ]


def test_continuous_calendar_gives_correct_lags_across_53_week_year(shop):
    # The Wednesdays from 23 December 2020 to 13 January 2021.
    tables = shop(
        order_log=[order(week, 1, 10, week - 155) for week in range(156, 160)]
    )
    assert to_sorted_rows(Features(tables).lines, "date_block_num") == [
        (156,),
        (157,),
        (157,),
        (158,),
    ]
    calendar = Calendar(continuous=True, base_year=2020)
    pipeline = Features(
        tables, FeatureSettings(Weeks(52, 53, 54, 55), calendar=calendar)
    )
    lagged_rows = to_sorted_rows(
        pipeline.model_rows(), "date_block_num", "item_cnt_day_lag_1"
    )
    assert lagged_rows == [(52, 0), (53, 1), (54, 2), (55, 3)]
    assert to_sorted_rows(
        pipeline.holdout_features(), *[f"item_cnt_day_lag_{lag}" for lag in (1, 2, 3)]
    ) == [(3, 2, 1)]


def test_mean_encodings_average_order_lines_not_panel_cells(shop):
    panel_df = (
        Features(shop(order_log=ORDERS_WITH_GAPS))
        .lagged_panel()
        .cells()
        .where("item_id = 10 AND warehouse_id = 2")
    )
    assert to_sorted_rows(
        panel_df, "date_block_num", "item_ids_char_avg_item_cnt_day"
    ) == [(1, 2.5), (4, 4.5)]


def test_missing_route_falls_back_to_global_mean_delivery_time(shop):
    pipeline = Features(
        shop(
            order_log=ORDERS_WITH_GAPS,
            delivery_times=[("СК1", 0, 5.0), ("СК01", 0, 7.0), ("СК9", 3, 18.0)],
        )
    )
    assert set(
        to_sorted_rows(pipeline.training_features(), "warehouse_id", "delivery")
    ) == {(1, 6.0), (2, 10.0)}


@pytest.mark.parametrize(
    ("settings", "category_price"),
    [(FeatureSettings(), 3), (FeatureSettings(fill_rules=PRODUCTION_FILL_RULES), 0)],
)
def test_imputes_missing_prices_with_median_and_quantities_with_zero(
    shop, settings, category_price
):
    prices = [1, 2, 4, 10]
    tables = shop(
        order_log=[order(week, 1, price, 1) for week in (1, 2) for price in prices],
        item_catalog=[(f"НМ{price}", 0, 1, price, float(price)) for price in prices],
    )
    first_week_df = (
        Features(tables, settings).training_features().where("date_block_num = 1")
    )
    lag_columns = (
        "item_ids_char_avg_item_price_lag_1",
        "item_category_id_avg_item_price_lag_1",
        "item_cnt_day_lag_1",
    )
    assert set(
        to_sorted_rows(
            first_week_df, *lag_columns, "item_ids_char_avg_item_price_lag_2"
        )
    ) == {(3, category_price, 0, 0)}


def test_holdout_quantities_do_not_leak_into_features(shop):
    def build_model_rows(holdout_quantity):
        order_lines = [order(week, 1, 10, 2) for week in (30, 120, 141, 142)] + [
            order(143, 1, 10, holdout_quantity)
        ]
        return Features(shop(order_log=order_lines)).model_rows()

    df = build_model_rows(1)
    assert_same_rows(df, build_model_rows(-5000))
    assert set(df.columns) == {"split", "item_cnt_day", *feature_names(LAGS)}
    assert len(feature_names(LAGS)) == 57 and not {
        "item_price",
        *ENCODING_COLUMNS,
    } & set(df.columns)


def test_train_and_test_columns_may_differ_only_by_label(spark):
    train_df = spark.range(1).selectExpr(
        "1 AS item_cnt_day", "2 AS delivery", "3 AS item_price"
    )
    require_same_features(train_df, train_df.drop("item_cnt_day"))
    with pytest.raises(InputError, match="item_price"):
        require_same_features(train_df, train_df.select("delivery"))


@pytest.mark.parametrize(
    "bounds", [(26, 25, 138, 143), (26, 110, 110, 143), (26, 110, 143, 143)]
)
def test_rejects_empty_or_overlapping_week_ranges(bounds):
    with pytest.raises(SettingsError):
        Weeks(*bounds)


def test_grid_size_estimate_is_exact_for_small_grid(spark, awkward_folder):
    assert_same_rows(
        approx_grid_size(spark, awkward_folder),
        run_sql("exact_grid_size", awkward_folder),
    )


def test_large_grid_size_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    lines_df = spark.range(0, 300_000, 1, 1).selectExpr(
        "int(id % 3) AS date_block_num",
        "id % 2 AS warehouse_id",
        "id DIV 4 AS item_id",
        "id % 4 AS item_charac_id",
    )
    estimates = to_sorted_rows(
        estimate_grid_size(lines_df), "date_block_num", "skus", "skus_to_date"
    )
    assert estimates == [
        (week, pytest.approx(1e5, 0.03), pytest.approx(1e5 * (week + 1), 0.03))
        for week in range(3)
    ]
    assert (
        to_sorted_rows(
            estimate_grid_size(lines_df.union(lines_df).repartition(5)),
            "date_block_num",
            "skus",
            "skus_to_date",
        )
        == estimates
    )
