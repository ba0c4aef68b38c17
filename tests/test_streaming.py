"""Tests for the streaming jobs, including recovery after failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.errors import SettingsError
from shelfcast.operators.accuracy import get_latest_forecasts
from shelfcast.operators.cleaning import clean_catalog
from shelfcast.sources.schemas import RECEIPT_LOG, TABLES
from shelfcast.sources.tables import Tables
from shelfcast.streaming.orders import (
    ForecastErrorsJob,
    OrderIngestJob,
    SeriesLagsJob,
    WeeklyDemandJob,
)
from shelfcast.streaming.receipts import LeadTimeStatisticsJob
from shelfcast.streaming.sources import replay_as_stream
from tests.shops import order, make_receipt
from tests.support import assert_same_rows, to_sorted_rows, run_sql, fail_before_publish

JOB_FACTORIES = {
    "stream_order_ingest": lambda tables, output_dir: OrderIngestJob(
        tables.spark, output_dir
    ),
    "stream_weekly_demand": lambda tables, output_dir: WeeklyDemandJob(
        output_dir, clean_catalog(tables["item_catalog"])
    ),
    "stream_series_lags": lambda tables, output_dir: SeriesLagsJob(
        output_dir, clean_catalog(tables["item_catalog"])
    ),
    "stream_forecast_errors": lambda tables, output_dir: ForecastErrorsJob(
        output_dir, get_latest_forecasts(tables["issued_forecasts"])
    ),
    "stream_lead_time_stats": lambda tables, output_dir: LeadTimeStatisticsJob(
        tables.spark, output_dir
    ),
}


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("stream_weekly_demand", "order_log"),
        ("stream_series_lags", "order_log"),
        ("stream_lead_time_stats", "receipt_log"),
    ],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_folder, output, name, source
):
    tables = Tables(spark, awkward_folder)
    job = JOB_FACTORIES[name](tables, output)
    stream = replay_as_stream(tables, source, TABLES[source])
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        assert batch_id < 1, "power cut"

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream)
    assert_same_rows(
        JOB_FACTORIES[name](tables, output).catch_up(stream),
        run_sql(name, awkward_folder),
    )
    assert job.table.version().number == 3


@pytest.mark.parametrize(
    ("name", "source", "second_table"),
    [
        ("stream_order_ingest", "order_files", "orders"),
        ("stream_forecast_errors", "order_log", "scores"),
    ],
)
def test_failure_between_table_writes_causes_no_data_loss_or_duplicates(
    spark, awkward_folder, output, name, source, second_table
):
    tables = Tables(spark, awkward_folder)
    stream = replay_as_stream(tables, source, TABLES[source], batches=2)
    with fail_before_publish(f"{output}/{second_table}", 2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        JOB_FACTORIES[name](tables, output).catch_up(stream)
    assert_same_rows(
        JOB_FACTORIES[name](tables, output).catch_up(stream),
        run_sql(name, awkward_folder),
    )


def test_state_retains_weeks_needed_for_future_lags(shop, output):
    job = SeriesLagsJob(output, clean_catalog(shop()["item_catalog"]))
    batches = [
        [order(10, 1, 7, 1), order(6, 1, 7, 5)],
        [order(11, 1, 7, 2), order(6, 1, 7, 4), order(1, 1, 7, 9)],
    ]
    for batch_id, order_lines in enumerate(batches):
        job.apply(shop(order_log=order_lines)["order_log"], batch_id)
    assert to_sorted_rows(job.result()) == [(1, 7, 0, 12, 2, 1, 0, 0, 9, 5)]


def test_table_rejects_batch_from_different_checkpoint(spark, shop, output):
    batch_df = shop(receipt_log=[make_receipt(2)])["receipt_log"]
    LeadTimeStatisticsJob(spark, output).apply(batch_df, 5)
    with pytest.raises(SettingsError, match="another checkpoint"):
        LeadTimeStatisticsJob(spark, output).apply(batch_df, 0)


def test_multi_file_directory_is_streamed_in_place(
    spark, awkward_folder, tmp_path, output
):
    Tables(spark, awkward_folder)["receipt_log"].repartition(4).write.parquet(
        f"{tmp_path}/receipt_log.parquet"
    )
    job = LeadTimeStatisticsJob(spark, output)
    query = job.start(
        replay_as_stream(Tables(spark, str(tmp_path)), "receipt_log", RECEIPT_LOG)
    )
    query.awaitTermination()
    assert (
        f"{tmp_path}/receipt_log.parquet" in query.lastProgress.sources[0].description
    )
    assert_same_rows(job.result(), run_sql("stream_lead_time_stats", awkward_folder))
