import random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.components import EDGE_SCHEMA, connected_components
from shelfcast.llm.parcels import PARCEL_SCHEMA, Parcels
from shelfcast.llm.repeats import Spans
from shelfcast.session import create_small_df
from tests.llm.corpora import find_connected_components


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_of_path_star_and_isolated_pairs(spark, edges_per_task):
    path = random.Random(0).sample(range(-100, 200), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        create_small_df(spark, [*edges, (None, 5)], EDGE_SCHEMA), edges_per_task
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("fan_out", [4, 4096])
def test_single_and_multi_stage_shuffles_route_records_to_buckets(spark, fan_out):
    parcels = Parcels(np.dtype([("bucket", "i4"), ("value", "i8")]), 37, fan_out)

    def pack_batches(batches):
        values = (batch["id"].to_numpy() for batch in batches)
        return (
            parcels.pack(parcels.records(value % 37, value=value)) for value in values
        )

    def sum_bucket(records):
        return pa.record_batch({"total": [records["value"].sum()]})

    totals_df = parcels.per_bucket(
        spark.range(5000).mapInArrow(pack_batches, PARCEL_SCHEMA),
        sum_bucket,
        "total long",
    )
    assert sorted(row.total for row in totals_df.collect()) == sorted(
        sum(range(bucket, 5000, 37)) for bucket in range(37)
    )


def test_merges_adjacent_and_overlapping_ranges():
    spans = Spans.covering(
        *np.array([(1, 0, 2), (0, 5, 7), (0, 0, 9), (0, 9, 10), (0, 11, 12)]).T
    )
    assert np.column_stack(spans).tolist() == [[0, 0, 10], [0, 11, 12], [1, 0, 2]]
