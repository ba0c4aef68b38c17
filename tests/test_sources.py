"""Tests for reading raw tables and writing results. All names and corrupted strings are synthetic."""

import json
from dataclasses import replace
from itertools import product
from math import inf, nan
from pathlib import Path

import pytest

from shelfcast.errors import ConcurrentWriteError, InputError
from shelfcast.plans.inputs import UNDATED, write_holdout_split, prepare_inputs
from shelfcast.plans.lead_time_report import export_lead_times
from shelfcast.session import create_small_df
from shelfcast.sources.files import HadoopFileSystem
from shelfcast.sources.schemas import ORDER_LOG
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import CsvFormat, Tables
from tests.shops import make_export_lines, order, make_receipt
from tests.support import to_sorted_rows


def test_invalid_input_error_names_the_table_or_column(spark, tmp_path):
    with pytest.raises(InputError, match="cannot read order_log"):
        Tables(spark, str(tmp_path))["order_log"]
    spark.range(1).selectExpr("'СК1' AS warehouse_id").write.parquet(
        f"{tmp_path}/short"
    )
    with pytest.raises(InputError, match="lacks the columns fabricator_id, delivery"):
        Tables(spark, paths={"delivery_times": [f"{tmp_path}/short"]})["delivery_times"]
    wrong_type_df = spark.range(1).selectExpr(
        "id AS warehouse_id", "id AS fabricator_id", "1D AS delivery"
    )
    wrong_type_df.write.parquet(f"{tmp_path}/odd")
    with pytest.raises(InputError, match="warehouse_id is bigint, not string"):
        Tables(spark, paths={"delivery_times": [f"{tmp_path}/odd"]})["delivery_times"]


def test_csv_columns_are_mapped_by_header(spark, tmp_path):
    orders_path = tmp_path / "orders.csv"
    receipts_path = tmp_path / "receipts.csv"
    orders_path.write_text(
        "item_cnt_day;date;item_id;item_charac_id;warehouse_id;item_name;item_charac_name;warehouse_name\n"
        '<NULL>;1.2.2020 9:05:00;НМ1;12.0;СК1;"Зонт; ""А""\nБ";;x\\\n',
        encoding="utf-8-sig",
    )
    receipts_path.write_text(
        "Склад;СкладКод;Номенклатура_Производитель;Номенклатура_ПроизводительКод;"
        "ДокументРезерваДатаСоздания;ДатаПоступленияНаСклад\nСклад;СК1;Завод;017;a;b\n",
        encoding="utf-8",
    )
    tables = Tables(
        spark,
        paths={"order_log": [str(orders_path)], "receipt_log": [str(receipts_path)]},
        csv=CsvFormat(";"),
    )
    assert to_sorted_rows(tables["order_log"]) == [
        ("1.2.2020 9:05:00", "НМ1", 12, "СК1", None, 'Зонт; "А"\nБ', None, "x\\")
    ]
    assert to_sorted_rows(tables["receipt_log"]) == [
        ("Завод", "017", "Склад", "СК1", "a", "b")
    ]
    assert tables["receipt_log"].count() == 1


def test_failed_write_preserves_table_and_retry_replaces_it(spark, output):
    table = StoredTable(spark, output).replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(0, 8, 1, 4).selectExpr(
                "if(id = 7, raise_error('disk full'), id) AS id"
            )
        )
    assert to_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert to_sorted_rows(table.replace(spark.range(5, 6)).read()) == [(5,)]
    assert table.read(version=table.version(1)).count() == 3
    assert {*table.unused_locations(), *table.locations()} == set(
        map(str, Path(output).glob("run=*"))
    )
    assert (
        len(table.locations()) == 1
        and table.locations()[0] not in table.unused_locations()
    )


def test_version_is_published_only_once(spark, output):
    HadoopFileSystem(spark).create_json(f"{output}/1.json", "first")
    with pytest.raises(ConcurrentWriteError):
        HadoopFileSystem(spark).create_json(f"{output}/1.json", "second")
    assert HadoopFileSystem(spark).read_json(f"{output}/1.json") == "first"


def test_holdout_split_accounts_for_every_order_line(shop, output):
    order_lines = [
        order(142, 1, 1, nan),
        order(143, 1, 2, -inf),
        order(144, 1, 3, 1),
        ("soon", "НМ4"),
        (),
    ]
    split_table = write_holdout_split(shop(order_log=order_lines)["order_log"], output)
    expected = [
        ("test", "НМ2", -inf),
        ("train", "НМ1", None),
        (UNDATED, None, None),
        (UNDATED, "НМ4", None),
    ]
    assert (
        to_sorted_rows(split_table.read(), "split", "item_id", "item_cnt_day")
        == expected
    )


def test_holdout_split_round_trips_arbitrary_text(spark, output):
    special_chars = 'a ,"\\\n\r\t#\0\ufeff\u2028\x85📦'
    names = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ] + ["я" * 100_000]
    lines_df = create_small_df(
        spark, [(*order(9, 1, 1, 1.0), name, name, name) for name in names], ORDER_LOG
    )
    split_table = write_holdout_split(lines_df, output)
    assert to_sorted_rows(split_table.read().drop("split")) == to_sorted_rows(lines_df)


def test_large_single_partition_log_is_read_back_in_parallel(spark, output):
    line_df = create_small_df(
        spark, [(*order(9, 1, 1, 1.0), "two\nlines", "a", "b")], ORDER_LOG
    )
    split_table = write_holdout_split(
        spark.range(0, 250_000, 1, 1).crossJoin(line_df.hint("broadcast")).drop("id"),
        output,
    )
    task_files_df = split_table.read().selectExpr(
        "spark_partition_id() AS task", "input_file_name() AS file"
    )
    counts_by_file = task_files_df.groupBy("task", "file").count().collect()
    assert sorted(row["count"] for row in counts_by_file) == [50_000, 100_000, 100_000]
    assert len({row.task for row in counts_by_file}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_prepared_tables_match_reported_row_counts_and_have_no_nulls(
    spark, awkward_folder, output
):
    prepare_inputs(Tables(spark, awkward_folder), output)
    for summary in prepare_inputs(Tables(spark, awkward_folder), output).collect():
        written_df = StoredTable(spark, f"{output}/{summary.table_name}").read()
        assert (
            written_df.count() == written_df.na.drop().count() == summary.rows_kept > 0
        )


def test_lead_time_export_writes_json_lines_and_counts_receipts_without_timestamps(
    shop, output
):
    receipts = [
        make_receipt(-1 / 24),
        make_receipt(3)[:5],
        (*make_receipt(3)[:4], "yesterday", make_receipt(3)[5]),
    ]
    export = export_lead_times(shop(receipt_log=receipts)["receipt_log"], output)
    [line] = [
        line
        for file in Path(export.locations()[0]).glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert (
        json.loads(line).items()
        >= {"fabricator_id": "000000017", "receipts": 1, "max_days": -1}.items()
    )
    assert export.version().note == {"receipts_without_time": 2}
