from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfcast.llm.embedding_dedup import (
    GraphSearchConfig,
    tune_beam_width,
    find_near_duplicates,
)
from shelfcast.llm.hnsw import Graph
from shelfcast.llm.pivot_search import PivotIndex, quantize
from shelfcast.session import create_small_df
from tests.llm.corpora import find_connected_components, with_conflicting_columns

INVALID_VECTORS = [None, [1.0, None], [nan, 1.0], [1.0, inf], [-inf]]


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_near_duplicates_have_no_false_positives_and_high_recall(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(2500, 48))
    near_threshold = base_vectors[:600] + rng.normal(size=(600, 48)) * rng.uniform(
        0.2, 0.4, (600, 1)
    )
    dense_cluster = base_vectors[-1] + 0.1 * rng.normal(size=(900, 48))
    vectors = np.vstack(
        [base_vectors, near_threshold, dense_cluster, np.tile(base_vectors[0], (40, 1))]
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    true_degrees = adjacency.sum(axis=1) - 1
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    result = find_near_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        search=GraphSearchConfig(shard_size=1500),
    )
    result = result.orderBy("vec_id").toPandas()
    assert (result.n_links <= true_degrees).all() and result.n_links.sum() % 2 == 0
    assert (result.n_links / true_degrees)[true_degrees > 0].mean() >= 0.99
    assert all(
        components[row.vec_id] == components[row.component_id]
        for row in result.itertuples()
    )
    assert (
        np.mean(
            [components[row.vec_id] == row.component_id for row in result.itertuples()]
        )
        >= 0.995
    )
    assert result.kept.equals(result.vec_id == result.component_id)


def test_tuning_increases_beam_width_when_recall_is_low():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(3000, 48)))
    graph = Graph.build(vectors, 5, 16)
    queries = l2_normalize(vectors[:500] + 0.035 * rng.normal(size=(500, 48)))

    def compute_recall(beam_width):
        return (
            graph.matches(queries, 0.95, beam_width)[1].sum()
            / (queries @ vectors.T >= 0.95).sum()
        )

    tuned_width = tune_beam_width(graph, queries, 0.95, GraphSearchConfig(beam=2))
    assert (
        len(graph.layers) > 2
        and compute_recall(2) < 0.8
        and compute_recall(tuned_width) >= 0.97
        and tuned_width < 1000
    )


def test_near_duplicates_handle_invalid_and_edge_case_vectors(spark):
    singletons = list(
        enumerate(
            [*INVALID_VECTORS, [], [0.0, 0.0], [0.0, -0.0], [nan, 1.0], [-1.0, -1.0]]
        )
    )
    duplicates = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (20, None),
        (21, [1e300, 1e300, 0.0]),
        (22, [1e-300, 1e-300]),
    ]
    result_df = find_near_duplicates(
        make_embeddings_df(
            spark, [*singletons, *duplicates, (23, [1.0, 1.0]), (None, [1.0, 1.0])]
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in singletons] + [
        (vec_id, 3, 20, vec_id == 20) for vec_id in range(20, 24)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
    assert find_near_duplicates(make_embeddings_df(spark, [])).collect() == []


def brute_force_top_k(rows, k):
    valid_rows = (
        row
        for row in rows
        if None not in row and all(x is not None and isfinite(x) for x in row[1])
    )
    vectors = {
        vec_id: [floor(256 * x) for x in vector] for vec_id, vector in valid_rows
    }
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 50 == 0):
        scores = {
            candidate_id: sum(map(int.__mul__, vectors[query_id], vector))
            for candidate_id, vector in vectors.items()
        }
        del scores[query_id]
        for rank, vec_id in enumerate(
            sorted(
                scores, key=lambda candidate_id: (-scores[candidate_id], candidate_id)
            )[:k],
            1,
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def build_index_and_queries(spark, rows, **options):
    vectors_df = make_embeddings_df(spark, rows).withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    return PivotIndex.build(vectors_df, **options), vectors_df.where("vec_id % 50 = 0")


def test_top_k_is_exact_with_ties_and_edge_case_rows(spark):
    rng = np.random.default_rng(2)
    discrete = rng.integers(-2, 3, (1500, 4)) / 256
    continuous = rng.normal(size=(1500, 4)) * rng.uniform(0, 3, (1500, 1))
    rows = list(
        enumerate(
            [*discrete.tolist(), *continuous.tolist(), *[[9.0, 9.0, 9.0, 9.0]] * 700],
            -120,
        )
    )
    edge_cases = [
        *INVALID_VECTORS,
        [],
        [0.0] * 4,
        [1.0],
        [0.5] * 6,
        [4e6 + 1 / 256, 1.0],
        [4e6 + 3 / 256, -1.0],
    ]
    rows += [*zip(range(5000, 9000, 50), edge_cases), rows[120], (None, [50.0] * 4)]
    index, queries_df = build_index_and_queries(
        spark, [*rows, (9050, [1e30]), (9100, [1e9])], pivots=3, cell_size=900
    )
    assert sorted(map(tuple, index.search(queries_df, 5).collect())) == list(
        brute_force_top_k(rows, 5)
    )


def test_search_on_clustered_vectors_is_exact_and_prunes_most_cells(spark):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(21, 16))[np.arange(3000) % 21]
    rows = list(
        enumerate(l2_normalize(centroids + 0.1 * rng.normal(size=(3000, 16))).tolist())
    )
    index, queries_df = build_index_and_queries(spark, rows, sample_rows=500)
    assert sorted(map(tuple, index.search(queries_df, 3).collect())) == list(
        brute_force_top_k(rows, 3)
    )
    assert (
        index.visits(queries_df, 3).count()
        < 0.2 * queries_df.count() * index.cell_count
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, None)]]
)
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    index, queries_df = build_index_and_queries(spark, rows)
    assert list(map(tuple, index.search(queries_df, 5).collect())) == list(
        brute_force_top_k(rows, 5)
    )
