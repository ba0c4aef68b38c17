"""Tests for row numbering and sampling."""

from collections import Counter

from pyspark.sql.functions import asc, spark_partition_id

from shelfcast.operators.columns import union_all
from shelfcast.operators.ordering import (
    get_head_and_tail,
    with_global_row_number,
    sample,
)
from shelfcast.queries.orders import clean_orders
from shelfcast.queries.profiles import sample_rows
from tests.support import to_sorted_rows


def test_skewed_key_is_numbered_contiguously_across_partitions(spark):
    df = spark.range(0, 200_000, 1, 1).selectExpr(
        "if(id % 2 = 0, 7L, xxhash64(id)) AS value"
    )
    result_pdf = (
        with_global_row_number(df, [asc("value")], "place")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    result_pdf = result_pdf.sort_values("place")
    assert result_pdf.place.tolist() == list(range(1, 200_001))
    assert result_pdf.value.is_monotonic_increasing
    assert result_pdf.task[result_pdf.value == 7].nunique() > 1


def test_head_and_tail_overlap_for_small_table(spark):
    result_df = get_head_and_tail(spark.range(2), ["id"])
    assert to_sorted_rows(result_df) == [
        ("head", 1, 0),
        ("head", 2, 1),
        ("tail", 1, 1),
        ("tail", 2, 0),
    ]


def test_sample_depends_on_seed_not_partitioning(spark, awkward_folder):
    orders_df = clean_orders(spark, awkward_folder)
    sampled_rows = to_sorted_rows(sample_rows(spark, awkward_folder, seed=1))
    assert [row[0] for row in sampled_rows] == list(range(1, 11))
    assert Counter(row[1:] for row in sampled_rows) <= Counter(
        to_sorted_rows(orders_df)
    )
    assert to_sorted_rows(sample(orders_df.repartition(7), 10, seed=1)) == sampled_rows
    assert to_sorted_rows(sample(orders_df, 10, seed=2)) != sampled_rows


def test_sample_of_small_table_keeps_all_duplicates(spark):
    df = spark.range(5).selectExpr("nullif(id DIV 3, 0) AS value")
    assert to_sorted_rows(sample(df, 10, seed=1), "value") == to_sorted_rows(df)


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 1000, -1, if(id < 2000, -2 - id % 100, id)) AS value"
    )
    sampled_df = union_all(sample(df, 300, seed) for seed in range(5))
    group_counts = Counter(
        "one" if value == -1 else "ten" if value < 0 else "unique"
        for (value,) in to_sorted_rows(sampled_df, "value")
    )
    assert len(group_counts) == 3 and all(
        440 < count < 560 for count in group_counts.values()
    )
