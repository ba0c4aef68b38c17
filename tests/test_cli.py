"""Tests for the command-line interface."""

import pytest

from shelfcast.cli import main
from shelfcast.errors import SettingsError
from shelfcast.settings import ForecastSettings, apply_overrides
from shelfcast.sources.stored import StoredTable
from shelfcast.streaming.receipts import LeadTimeStatisticsJob
from tests.shops import (
    make_export_lines,
    order,
    format_order_line,
    make_receipt,
    write_tables,
)
from tests.support import to_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("cli"),
        order_log=[order(week, 1, 10, week % 3) for week in range(1, 14)],
        receipt_log=[make_receipt(2), make_receipt(4)],
        order_files=make_export_lines("orders.csv", [format_order_line(14, 1, 10, 2)]),
        receipt_files=make_export_lines("receipts.csv", [";".join(make_receipt(9))]),
        catalog_files=make_export_lines("catalog.csv", ["НМ10;0;17;1;5.5;a;b"]),
    )


def test_refresh_ingests_all_exports_and_updates_features(
    spark, folder, output, tmp_path
):
    assert main(f"refresh --tables {folder} --output {output}".split()) == 0
    assert to_sorted_rows(
        StoredTable(spark, f"{output}/catalog").read(), "item_id", "item_price"
    ) == [(10, 5.5)]
    assert to_sorted_rows(StoredTable(spark, f"{output}/lead_times").read()) == [
        (1, 17, 4.0, 3)
    ]
    assert to_sorted_rows(
        StoredTable(spark, f"{output}/panel").read([14]),
        "item_cnt_day",
        "item_cnt_day_lag_1",
    ) == [(2, 1)]

    assert (
        main(
            f"snapshot --tables {folder} --store {output} --weeks 4 9 11 14 --output {tmp_path}/fit".split()
        )
        == 0
    )
    holdout_df = StoredTable(spark, f"{tmp_path}/fit/snapshot").read(["test"])
    assert to_sorted_rows(
        holdout_df, "date_block_num", "delivery", "item_ids_char_avg_item_price_lag_1"
    ) == [(14, 4, 5.5)]


@pytest.mark.parametrize(
    ("months", "routes"), [("2020-03 2020-03", 1), ("2019-11 2020-02", 0)]
)
def test_lead_times_are_filtered_by_month_range(spark, folder, output, months, routes):
    assert (
        main(
            f"lead-times --tables {folder} --months {months} --output {output}".split()
        )
        == 0
    )
    assert StoredTable(spark, output, file_format="json").read().count() == routes


def test_stream_processes_only_new_files(spark, shop, tmp_path, output):
    for lead_time_days in (2, 6):
        shop(receipt_log=[make_receipt(lead_time_days)])["receipt_log"].write.parquet(
            f"{tmp_path}/landing", mode="append"
        )
        assert (
            main(
                f"stream lead-times --landing {tmp_path}/landing --output {output}".split()
            )
            == 0
        )
    assert to_sorted_rows(
        LeadTimeStatisticsJob(spark, output).result(), "receipts", "percentile_50"
    ) == [(2, 4)]


def test_query_prints_or_writes_result(spark, folder, output, capsys):
    assert main(f"query receipt_distinct_counts --tables {folder}".split()) == 0
    assert "warehouse_numbers" in capsys.readouterr().out
    assert (
        main(
            f"query clean_orders --tables {folder} --output {output} --format csv".split()
        )
        == 0
    )
    assert StoredTable(spark, output, file_format="csv").read().count() == 13


def test_missing_input_exits_with_error_message(tmp_path, output, capsys):
    assert (
        main(f"forecast --production --tables {tmp_path} --output {output}".split())
        == 1
    )
    assert "shelfcast: cannot read order_log" in capsys.readouterr().err


def test_applies_nested_overrides_and_rejects_invalid_settings():
    settings = apply_overrides(
        ForecastSettings(),
        {"forest": {"trees": 9}, "features": {"outliers": {"price": 50.0}}},
    )
    assert (
        settings.forest.trees,
        settings.forest.max_depth,
        settings.features.outliers.price,
    ) == (9, 30, 50)
    with pytest.raises(SettingsError, match="but no tress"):
        apply_overrides(ForecastSettings(), {"forest": {"tress": 9}})
    with pytest.raises(SettingsError, match="models must be"):
        apply_overrides(ForecastSettings(), {"models": ["stack"]})
