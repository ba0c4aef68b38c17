"""Tests for order line cleaning and outlier filtering. All malformed strings are synthetic."""

from datetime import date, timedelta
from math import inf, nan

import pytest

from shelfcast.operators.cleaning import (
    clean_catalog,
    clean_orders,
    handle_missing,
    missing_to_null,
    prefilter_orders_by_weeks,
    get_rejected_orders,
)
from shelfcast.operators.columns import pack_sku, unpack_sku
from shelfcast.operators.narrowing import downcast_columns, downcast_to_fit
from shelfcast.plans.features import Features
from shelfcast.queries.features import narrow_types
from shelfcast.session import create_small_df
from shelfcast.settings import OutlierCaps, FeatureSettings, QuantileRule
from tests.shops import order
from tests.support import to_sorted_rows

QUANTILE_OUTLIER_SETTINGS = FeatureSettings(outliers=QuantileRule())


def test_missing_values_are_nulled_dropped_or_zero_filled(spark):
    df = create_small_df(
        spark,
        [("", 1.0), ("<NULL>", nan), (" ", inf), ("NA", 2.0)],
        "name string, number double",
    )
    assert to_sorted_rows(missing_to_null(df)) == [
        (None, None),
        (None, 1.0),
        (" ", None),
        ("NA", 2.0),
    ]
    assert to_sorted_rows(missing_to_null(df, ("NA",)), "name") == [
        (None,),
        ("",),
        (" ",),
        ("<NULL>",),
    ]
    assert to_sorted_rows(handle_missing(df, "drop")) == [("NA", 2.0)]
    assert to_sorted_rows(handle_missing(df, "zero")) == [
        (" ", 0.0),
        ("0", 0.0),
        ("0", 1.0),
        ("NA", 2.0),
    ]


def test_incomplete_orders_are_dropped_or_zero_filled(shop):
    missing_item_row = (order(5, 1, 1, 1)[0], "<NULL>", 1, "СК1", 1.0)
    orders_df = shop(
        order_log=[
            order(5, 1, 1, 2, 3),
            order(5, 1, 2, nan, 3),
            order(5, 1, 3, 2, None),
            missing_item_row,
        ]
    )["order_log"]
    columns = "item_id", "item_charac_id", "item_cnt_day"
    assert to_sorted_rows(clean_orders(orders_df), *columns) == [(1, 3, 2)]
    assert to_sorted_rows(clean_orders(orders_df, "zero"), *columns) == [
        (1, 3, 2),
        (2, 3, 0),
        (3, 0, 2),
    ]


@pytest.mark.parametrize(
    "weeks", [[1], [53], [143], [105, 157, 209], range(139, 143), range(-60, 300), []]
)
def test_prefilter_keeps_all_rows_in_requested_weeks(shop, weeks):
    days = [date(2017, 1, 1) + timedelta(days=offset) for offset in range(5 * 366)]
    timestamps = [
        text
        for day in days
        for text in (
            f"{day:%d.%m.%Y} 9:00:00",
            f"{day.day}.{day.month}.{day.year} 9:0:0",
        )
    ]
    orders_df = shop(order_log=[(text, "НМ1", 0, "СК1", 1.0) for text in timestamps])[
        "order_log"
    ]
    filtered_rows, all_rows = (
        to_sorted_rows(clean_orders(df), "date_block_num")
        for df in (prefilter_orders_by_weeks(orders_df, weeks), orders_df)
    )
    assert [row for row in filtered_rows if row[0] in weeks] == [
        row for row in all_rows if row[0] in weeks
    ]
    assert len(filtered_rows) < len(all_rows) / 5 or len(weeks) > 52


def test_rejected_order_reports_first_validation_error(shop):
    timestamp = order(5, 1, 1, 1)[0]
    orders = [
        (" ", None, None, "", nan),
        (timestamp, "", 1, "x", 1.0),
        (timestamp, "НМ1", 1, "СК1", inf),
    ]
    orders_df = shop(order_log=orders)["order_log"]
    expected_errors = [
        ("item_cnt_day", "missing"),
        ("item_id", "missing"),
        ("order_date", "unreadable"),
    ]
    assert (
        to_sorted_rows(get_rejected_orders(orders_df), "bad_column", "reason")
        == expected_errors
    )


def test_catalog_dedup_keeps_highest_priced_row_per_sku(shop):
    entries = [
        ("НМ01", 0, 9, 9, 5.0),
        ("НМ1", None, 2, None, 7.0),
        ("XX1 ", 0, 1, 8, 7.0),
        ("НМ1", 0, 9, 9, nan),
    ]
    assert to_sorted_rows(
        clean_catalog(shop(item_catalog=entries)["item_catalog"])
    ) == [(1, 0, 2, 0, 7.0)]


def test_fixed_caps_include_zero_and_exclude_upper_bound(shop):
    orders = [order(5, 1, 1, quantity) for quantity in (-1, 0, 29, 30)] + [
        order(5, 1, 2, 1),
        order(143, 1, 1, 1),
    ]
    trimmed_df = Features(
        shop(order_log=orders, item_catalog=[("НМ2", 0, 1, 1, 10_000.0)])
    ).trimmed_lines()
    assert to_sorted_rows(trimmed_df, "item_cnt_day") == [(0,), (29,)]


def test_price_cap_is_computed_after_quantity_filter(shop):
    orders = [order(5, 1, item, 1) for item in (1, 2)] + [order(5, 1, 3, -1)] * 8
    catalog = [
        (f"НМ{item}", 0, 1, 1, price)
        for item, price in [(1, 100.0), (2, 200.0), (3, 9000.0)]
    ]
    assert Features(
        shop(order_log=orders, item_catalog=catalog), QUANTILE_OUTLIER_SETTINGS
    ).caps == OutlierCaps(3, 195)


def test_percentile_caps_drop_all_rows_when_prices_are_equal(shop):
    tables = shop(
        order_log=[order(5, 1, 1, 1)] * 7, item_catalog=[("НМ1", 0, 1, 1, 0.1)]
    )
    assert Features(tables, QUANTILE_OUTLIER_SETTINGS).trimmed_lines().isEmpty()


def test_pack_and_unpack_sku_round_trip(spark):
    skus = [(-1, 2**40, "a"), (0, -1, "b"), (2**40, -1, "c")]
    packed_df = pack_sku(
        create_small_df(
            spark, skus, "item_id bigint, item_charac_id bigint, name string"
        )
    )
    assert packed_df.columns == ["item_ids_char", "name"]
    assert to_sorted_rows(unpack_sku(packed_df)) == skus


def test_downcast_rounds_half_to_even(spark):
    columns = (
        "item_ids_char_avg_item_cnt_day_lag_1",
        "item_cnt_day",
        "item_ids_char_avg_item_price",
        "item_price",
    )
    df = downcast_columns(
        create_small_df(
            spark, [[2.5] * 4, [3.5] * 4, [None] * 4], dict.fromkeys(columns, "double")
        )
    )
    assert [dtype for _, dtype in df.dtypes] == ["float", "smallint", "double", "float"]
    assert to_sorted_rows(df) == [
        (None, None, None, None),
        (2, 2, 2.5, 2.5),
        (4, 4, 3.5, 3.5),
    ]


def test_downcast_raises_on_overflow(spark):
    with pytest.raises(Exception, match="item_cnt_day does not fit smallint"):
        downcast_columns(
            create_small_df(spark, [[40_000.0]], "item_cnt_day double")
        ).collect()


def test_large_quantity_widens_types_without_changing_other_values(spark, shop):
    orders = [order(5, 1, 1, 2.5), order(6, 1, 1, 3.5)]
    baseline_df, high_volume_df = (
        narrow_types(spark, shop(order_log=orders + [order(20, 1, 1, 20)] * n).folder)
        for n in (0, 2000)
    )
    assert to_sorted_rows(
        high_volume_df.where("date_block_num < 20")
    ) == to_sorted_rows(baseline_df)
    assert to_sorted_rows(high_volume_df, "item_cnt_day", "item_cnt_day_lag_1") == [
        (2, 0),
        (4, 2),
        (40_000, 0),
    ]
    assert (
        dict(baseline_df.dtypes)["item_cnt_day"] == "smallint"
        and dict(high_volume_df.dtypes)["item_cnt_day"] == "int"
    )
    assert {dtype for name, dtype in high_volume_df.dtypes if name.endswith("_id")} == {
        "smallint"
    }


def test_downcast_keeps_ids_exact_and_rounds_quantities_that_overflow_bigint(spark):
    schema = "item_id long, fabricator_id long, item_cnt_day double"
    df = create_small_df(spark, [(2**60 + 1, 40_000, 2.5), (1, None, 1e30)], schema)
    assert [dtype for _, dtype in downcast_to_fit(df).dtypes] == [
        "bigint",
        "int",
        "double",
    ]
    assert to_sorted_rows(downcast_to_fit(df)) == [
        (1, None, 1e30),
        (2**60 + 1, 40_000, 2),
    ]
