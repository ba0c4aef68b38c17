"""Tests for query plan properties that matter at scale."""

import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.errors import SettingsError
from shelfcast.operators.demand import aggregate_batch_demand, weekly_demand
from shelfcast.operators.joins import BROADCAST_THRESHOLD_CONF, lookup_join
from shelfcast.operators.narrowing import downcast_columns
from shelfcast.operators.panel import Panel
from shelfcast.plans.features import Features, get_snapshot_table
from shelfcast.queries import accuracy, features, orders, panel, profiles, updates
from shelfcast.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    make_scratch_path,
    get_checkpoint_dir,
)
from shelfcast.settings import OutlierCaps
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import Tables
from tests.support import assert_same_rows, to_sorted_rows


@pytest.fixture
def cluster(spark):
    """Return a session with auto-broadcast joins and AQE disabled, so shuffle partitions are never coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(cluster, plan_of):
    skewed_df = cluster.range(0, 24_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 7, id % 5000) AS key"
    )
    lookup_df = cluster.range(4000).selectExpr("id AS key", "-id AS value")
    broadcast_df = lookup_join(skewed_df, lookup_df, ["key"], 4000)
    cluster.conf.set(BROADCAST_THRESHOLD_CONF, 7999)
    salted_df = lookup_join(skewed_df, lookup_df, ["key"], 4000)
    assert count_shuffles(plan_of(broadcast_df)) == 0 and "Broadcast" not in plan_of(
        salted_df
    )
    assert_same_rows(salted_df, broadcast_df)
    assert (
        max(
            count
            for _, count in salted_df.groupBy(spark_partition_id()).count().collect()
        )
        < 8000
    )


def test_duplicate_rows_within_one_input_split_are_salted(cluster):
    cluster.conf.set(BROADCAST_THRESHOLD_CONF, 0)
    skewed_df = cluster.range(0, 8000, 1, 1).selectExpr("id DIV 8000 AS key")
    lookup_df = cluster.range(9).toDF("key")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], 9, from_files=True)
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 4000


def test_large_catalog_is_filtered_to_batch_skus_before_shuffle(
    cluster, sample_folder, plan_of
):
    pipeline = Features(Tables(cluster, sample_folder))
    lines_df = materialize(pipeline.lines.limit(20))
    catalog_df = materialize(pipeline.catalog.repartition(3))
    cluster.conf.set(BROADCAST_THRESHOLD_CONF, 40)
    demand_df = aggregate_batch_demand(
        lines_df, catalog_df, catalog_df.count(), OutlierCaps()
    )
    assert re.search(
        r"Exchange \(\d+\)\n.*Project.*\n.*BroadcastHashJoin", plan_of(demand_df)
    )
    assert_same_rows(demand_df, weekly_demand(lines_df, catalog_df))


def test_sampling_filters_hash_buckets_before_shuffle(cluster, sample_folder, plan_of):
    plan = plan_of(profiles.sample_rows(cluster, sample_folder))
    assert re.search(
        r"Condition : .*xxhash64.* IN \(", re.split(r"\n\(\d+\) Exchange", plan)[0]
    )


def test_panel_lookup_processes_only_requested_sku(cluster, sample_folder):
    with patch.object(
        Panel, "cells", autospec=True, side_effect=Panel.cells
    ) as cells_spy:
        panel.panel_lookup(cluster, sample_folder)
    assert set(
        to_sorted_rows(cells_spy.call_args.args[0].skus, "item_id", "item_charac_id")
    ) == {(508, 1)}


def test_lead_time_refresh_pushes_down_month_filter(cluster, sample_folder, plan_of):
    with patch.object(
        StoredTable, "replace", autospec=True, side_effect=StoredTable.replace
    ) as replace_spy:
        updates.delivery_times_refresh(cluster, sample_folder)
    assert re.search(
        r"PushedFilters: .*StringContains\(received_at,3\.2020 \)",
        plan_of(replace_spy.call_args.args[1]),
    )


def test_cleaning_prunes_name_columns_and_parses_timestamps_once(
    cluster, sample_folder, plan_of
):
    plan = plan_of(orders.outlier_filter_fixed(cluster, sample_folder))
    assert "item_name" not in plan and plan.count("regexp_replace") == 1
    assert re.search(r"PushedFilters: .*IsNotNull\(item_cnt_day\)", plan)


def test_panel_cells_are_never_shuffled(cluster, sample_folder, plan_of):
    plan = plan_of(features.training_features(cluster, sample_folder))
    assert count_shuffles(plan) == 0 and not re.search(
        "Cartesian|NestedLoop|Python", plan
    )
    assert count_shuffles(plan_of(panel.series_coverage(cluster, sample_folder))) == 0


def test_downcasting_avoids_whole_stage_codegen(cluster, plan_of):
    df = cluster.range(9).selectExpr(
        *[f"rand({lag}) AS item_cnt_day_lag_{lag}" for lag in range(50)]
    )
    assert plan_of(downcast_columns(df)).splitlines()[1].startswith("Project")


def test_snapshot_is_written_without_sorting(spark, output):
    def get_recent_plans():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(5)
        )
        return [
            executions.apply(index).physicalPlanDescription()
            for index in range(executions.size())
        ]

    df = spark.range(100).selectExpr("if(id % 4 = 0, 'test', 'train') AS split", "id")
    snapshot = get_snapshot_table(spark, output).replace(df)
    write_plans = [plan for plan in get_recent_plans() if output in plan]
    assert write_plans and not any(re.search(r"Sort", plan) for plan in write_plans)
    assert snapshot.version().partitions == {"train", "test"}
    assert_same_rows(snapshot.read(), df)


def test_week_filter_is_pushed_down_to_scan(cluster, sample_folder, plan_of):
    plan = plan_of(accuracy.align_predictions(cluster, sample_folder))
    assert re.search(r"PushedFilters: .*StringContains\(order_date,9\.2020 \)", plan)


def test_largest_forecast_misses_applies_partial_limit_before_shuffle(
    cluster, sample_folder, plan_of
):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(accuracy.largest_forecast_misses(cluster, sample_folder)),
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    shared_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    context_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(context_dir.glob("rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert (
        context_dir.is_relative_to(shared_dir)
        and set(context_dir.glob("rdd-*")) - existing_checkpoints
        and materialized_df.count() == 5
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_DIR_KEY: "hdfs:///shared/"}, sparkContext=context
    )
    assert make_scratch_path(configured_session, "report").startswith(
        "hdfs:///shared/report-"
    )
    with pytest.raises(SettingsError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
