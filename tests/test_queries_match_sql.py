"""Check each query that has reference SQL against the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast import queries
from shelfcast.operators.joins import BROADCAST_THRESHOLD_CONF
from shelfcast.operators.percentiles import MAX_SORTED_VALUES_KEY
from shelfcast.queries import sql
from tests.support import assert_same_rows, run_sql

# Force small tables through the large-scale code paths, in a time zone with DST transitions.
LARGE_SCALE_CONF = {
    BROADCAST_THRESHOLD_CONF: "0",
    MAX_SORTED_VALUES_KEY: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}
CONF_BY_DATASET = {"sample": {}, "awkward": LARGE_SCALE_CONF, "empty": {}}
QUERIES_REQUIRING_TRAIN_ROWS = {"standard_scale"}
CASES = [
    (name, dataset)
    for name in sorted(queries.get_query_registry().keys() & sql.names())
    for dataset in CONF_BY_DATASET
    if dataset != "empty" or name not in QUERIES_REQUIRING_TRAIN_ROWS
]


@pytest.fixture(scope="module")
def folders(sample_folder, awkward_folder, empty_folder):
    return {"sample": sample_folder, "awkward": awkward_folder, "empty": empty_folder}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases in a thread pool, since a single query on such small tables uses few cores."""

    def run_query(name, dataset):
        session = spark.newSession()
        for key, value in CONF_BY_DATASET[dataset].items():
            session.conf.set(key, value)
        return queries.get_query_registry()[name](session, folders[dataset]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["shop"]): pool.submit(run_query, case["name"], case["shop"])
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "shop"), CASES)
def test_query_matches_reference_sql(results, folders, name, shop):
    assert_same_rows(results[name, shop].result(), run_sql(name, folders[shop]))
