"""Tests for exact percentiles and the summary statistics built on them."""

import numpy as np
import pytest
from pytest import approx
from shelfcast.operators.columns import aggregate
from shelfcast.operators.lead_times import (
    compute_lead_time_statistics,
    filter_valid_receipts,
)
from shelfcast.operators.percentiles import MAX_SORTED_VALUES_KEY, ValueCounts
from shelfcast.session import create_small_df
from tests.shops import make_receipt
from tests.support import to_sorted_rows

RNG = np.random.default_rng(3)
VALUES_BY_GROUP = {
    "wide": RNG.normal(size=2000) * 10.0 ** RNG.integers(-200, 200, 2000),
    "narrow": 1e15 + RNG.permutation(3000),
    "hot": np.concatenate([np.full(1000, 0.1), np.zeros(300), RNG.normal(size=1700)]),
    "single": np.array([-7.0]),
}
QUANTILES = {"least": 0, "p07": 0.07, "median": 0.5, "p99": 0.99, "greatest": 1}


def make_value_counts(spark, values):
    return ValueCounts.of_columns(
        create_small_df(spark, [[value] for value in values], "x double"), ["x"]
    )


@pytest.mark.parametrize("sorted_values", [1, 4000, 1_000_000])
def test_percentiles_are_exact_regardless_of_sort_limit(spark, sorted_values):
    session = spark.newSession()
    session.conf.set(MAX_SORTED_VALUES_KEY, sorted_values)
    rows = [
        (name, value)
        for name, values in VALUES_BY_GROUP.items()
        for value in [*values.tolist(), None]
    ]
    summary_df = ValueCounts.of(
        create_small_df(session, rows, "name string, value double"), ["name"]
    ).summary(QUANTILES)
    expected = {
        name: approx(
            [
                len(values),
                values.mean(),
                *np.quantile(values, list(QUANTILES.values())),
            ],
            rel=1e-11,
            abs=0,
        )
        for name, values in VALUES_BY_GROUP.items()
    }
    actual = {name: stats for name, *stats in summary_df.collect()}
    assert actual == expected
    assert actual["narrow"][4] == 1e15 + 1499.5


def test_lead_time_statistics(shop):
    receipts_df = filter_valid_receipts(
        shop(receipt_log=[make_receipt(days) for days in (1.9, 2, 4.5, 10)])[
            "receipt_log"
        ]
    )
    assert to_sorted_rows(
        compute_lead_time_statistics(receipts_df, ["fabricator_id"])
    ) == [(17, 4, 3, approx(8.2), 10, 1, 4.25)]
