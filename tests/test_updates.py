"""Tests for loading exports and refreshing stored tables across reruns and failures. Export lines are synthetic."""

import pytest

from shelfcast.operators.cleaning import clean_catalog
from shelfcast.queries import updates
from shelfcast.sources.stored import StoredTable
from tests.shops import make_export_lines, order, format_order_line, write_tables
from tests.support import assert_same_rows, to_sorted_rows


@pytest.fixture(scope="module")
def late_folder(tmp_path_factory):
    """Write twenty weeks of one series, plus a late-arriving order line for week 5 from another warehouse."""
    order_lines = [order(week, 1, 10, week) for week in range(1, 21)]
    export_lines = make_export_lines(
        "late.csv", [format_order_line(5, 2, 10, 3), "broken"]
    )
    return write_tables(
        tmp_path_factory.mktemp("late"), order_log=order_lines, order_files=export_lines
    )


def test_delivery_times_refresh_is_idempotent(spark, awkward_folder, output):
    first_df, rerun_df = (
        updates.delivery_times_refresh(spark, awkward_folder, output) for _ in range(2)
    )
    assert_same_rows(
        rerun_df.drop("old_delivery", "change_kind"),
        first_df.drop("old_delivery", "change_kind"),
    )
    assert set(to_sorted_rows(rerun_df, "change_kind")) == {("kept",)}


def test_late_arriving_line_rewrites_only_affected_week_partitions(
    spark, late_folder, output
):
    first_df = updates.panel_refresh(spark, late_folder, output)
    demand_table, panel_table = (
        StoredTable(spark, f"{output}/{name}") for name in ("weekly_demand", "panel")
    )
    assert demand_table.written_since(1).partitions == {"5"}
    assert panel_table.written_since(1).partitions == {"5", "6", "7", "8", "9", "11"}

    rerun_df = updates.panel_refresh(spark, late_folder, output)
    assert demand_table.version().number == panel_table.version().number == 2
    assert_same_rows(rerun_df.drop("change_kind"), first_df.drop("change_kind"))
