"""Near-duplicate detection for embeddings, using one HNSW graph per shard (see `hnsw`).

Identical vectors are deduplicated, and the rest are hash-partitioned into shards of bounded size. Each
task takes a pair of shards and queries each shard's graph with the other's vectors. It first measures
recall on a sample against brute force, doubling the beam width until recall is high enough. Every link
is verified in double precision. Tasks emit only per-vector link counts and a spanning forest, so a
large near-duplicate cluster is never expanded into a list of pairs.
"""

from dataclasses import dataclass
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfcast.errors import SettingsError
from shelfcast.functions.hashing import mix64
from shelfcast.llm.arrays import (
    flatten_list_array,
    sizes_to_offsets,
    slice_by_size,
    to_list_array,
)
from shelfcast.llm.components import connected_components, merge_component_labels
from shelfcast.llm.hnsw import NODE_BATCH_SIZE, Graph
from shelfcast.llm.vectors import is_finite, deduplicate_vectors, to_padded_matrix
from shelfcast.session import materialize, materialize_and_observe

_NODE_SCHEMA = (
    "shard long, node long, copies long, vector array<double>, neighbours array<int>"
)
_LINK_BATCH_SIZE = 500_000
_MAX_TASKS = 50_000
_MIN_SHARD_SIZE = 200


@dataclass(frozen=True)
class GraphSearchConfig:
    """HNSW build and search parameters. `beam` is the construction beam width and the initial width for recall tuning."""

    shard_size: int = 25_000
    degree: int = 24
    beam: int = 32
    audit_queries: int = 256
    min_recall: float = 0.98


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    search: GraphSearchConfig = GraphSearchConfig(),
) -> DataFrame:
    """Link `embedding` vectors with cosine similarity of at least `threshold`. The search is approximate, with no false positives.

    Returns one row per `vec_id` with `n_links` (the number of linked vectors), `component_id` (the
    minimum id in its connected component) and `kept` (whether `vec_id` equals `component_id`).

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, are never linked.
    Shorter vectors are zero-padded. Rows that share an id, including exact duplicates, are deduplicated
    to the greatest valid vector, and rows with a null id are dropped. Empty input gives an empty
    result, and other columns are ignored.
    """
    if (
        not 0 < threshold < 1
        or search.degree < 2
        or min(search.shard_size, search.beam, search.audit_queries) < 1
    ):
        raise SettingsError(
            "the threshold must lie between 0 and 1, and the sizes of the graph search be positive"
        )
    vector = embeddings["embedding"].cast("array<double>")
    vectors = deduplicate_vectors(
        embeddings,
        when(is_finite(vector) & exists(vector, lambda value: value != 0), vector),
    )
    vectors = materialize(
        vectors.withColumn(
            "digest", struct(xxhash64("vector"), xxhash64(lit(1), "vector"))
        )
    )
    by_digest = vectors.where("vector IS NOT NULL").groupBy("digest")
    nodes = by_digest.agg(
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    nodes, (num_nodes, dimension) = materialize_and_observe(
        nodes, "struct(count(*), max(size(vector)))"
    )

    num_shards = _choose_shard_count(
        num_nodes,
        search.shard_size,
        embeddings.sparkSession.sparkContext.defaultParallelism,
    )
    linker = _SimilarityLinker(dimension, threshold, search)
    sharded_nodes = nodes.select(
        pmod(xxhash64("node"), lit(num_shards)).alias("shard"),
        "node",
        "copies",
        "vector",
    )
    graphs = materialize(
        _group_one_per_task(sharded_nodes, "shard", num_shards).applyInArrow(
            lambda shard: linker.build(shard), _NODE_SCHEMA
        )
    )
    replicated_graphs = graphs.withColumn(
        "other", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    pair_id_sql = "greatest(shard, other) * (greatest(shard, other) + 1) DIV 2 + least(shard, other)"
    shard_pairs = _group_one_per_task(
        replicated_graphs.withColumn("pair", expr(pair_id_sql)),
        "pair",
        num_shards * (num_shards + 1) // 2,
    )
    edges = materialize(
        shard_pairs.applyInArrow(
            lambda shard_pair: linker.link(shard_pair),
            "node long, root long, links long",
        )
    )

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    node_components = (
        nodes.drop("vector")
        .join(link_counts, "node", "left")
        .join(connected_components(edges), "node", "left")
    )
    result_df = vectors.drop("vector").join(node_components, "digest", "left")
    result_df = result_df.selectExpr(
        "vec_id",
        "nvl(copies - 1, 0) + nvl(links, 0) AS n_links",
        "coalesce(root, node, vec_id) AS component_id",
    )
    return result_df.withColumn("kept", col("vec_id") == col("component_id"))


def tune_beam_width(
    graph: Graph, queries: np.ndarray, threshold: float, search: GraphSearchConfig
) -> int:
    """Double the beam width until it passes two recall checks against brute force, and return it.

    One check uses the first `search.audit_queries` queries. Since few of those may have a match, the
    other uses synthetic probes just within the similarity threshold of a node, the hardest matches to find.
    """
    rng = np.random.default_rng(len(graph.vectors))
    targets = graph.vectors[rng.integers(len(graph.vectors), size=search.audit_queries)]
    noise = rng.normal(size=targets.shape)
    orthogonal_noise = _l2_normalize(
        noise - np.sum(noise * targets, axis=1, keepdims=True) * targets
    )
    probes = _l2_normalize(
        threshold * targets + 0.999 * sqrt(1 - threshold**2) * orthogonal_noise
    )
    beam_width = search.beam
    for sample in (probes, queries[: search.audit_queries]):
        expected_counts = np.sum(sample @ graph.vectors.T >= threshold, axis=1)
        sample = sample[expected_counts > 0]
        expected_counts = expected_counts[expected_counts > 0]
        while len(sample) and beam_width < len(graph.vectors):
            if (
                np.mean(
                    graph.matches(sample, threshold, beam_width)[1].sum(axis=1)
                    / expected_counts
                )
                >= search.min_recall
            ):
                break
            beam_width *= 2
    return beam_width


def _choose_shard_count(num_vectors: int, shard_size: int, num_cores: int) -> int:
    """Choose enough shards to respect `shard_size` and, unless shards would be tiny, to keep all cores busy with pairs."""
    return max(
        ceil(num_vectors / shard_size),
        min(isqrt(2 * num_cores), num_vectors // _MIN_SHARD_SIZE),
        1,
    )


def _group_one_per_task(
    df: DataFrame, group_id_col: str, num_groups: int
) -> GroupedData:
    """Group by a zero-based id. Groups are expensive for their size, so prevent Spark from coalescing them into few tasks."""
    num_tasks = min(num_groups, _MAX_TASKS)
    with_task_id = df.withColumn("task", (col(group_id_col) % num_tasks).cast("int"))
    return with_task_id.repartitionById(num_tasks, "task").groupBy("task", group_id_col)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit length. Scaling by the largest component first keeps the squares from overflowing."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(
        np.finfo(float).smallest_subnormal
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1)


@dataclass(frozen=True)
class _SimilarityLinker:
    """Builds and searches shard graphs, stored as one row per node with its `neighbours` in each layer, base layer first."""

    width: int
    threshold: float
    search: GraphSearchConfig

    def build(self, shard: pa.Table) -> pa.Table:
        shard = _sort_in_graph_order(shard).drop_columns("task")
        layers = Graph.build(
            self._vectors(shard), self.search.degree, self.search.beam
        ).layers[::-1]
        nodes = np.concatenate([np.arange(len(layer)) for layer in layers])
        neighbours = np.concatenate(layers)[np.argsort(nodes, kind="stable")]
        return shard.append_column(
            "neighbours",
            to_list_array(neighbours.ravel(), np.bincount(nodes) * neighbours.shape[1]),
        )

    def link(self, shard_pair: pa.Table) -> pa.Table:
        """Find the links between two shards, or within a single shard.

        A link is counted when its lower-index endpoint finds it. The higher-index endpoint counts it only if
        the lower one found no forward matches at all, which is the failure mode of graph search. Each link
        therefore has two chances to be found but is counted once.
        """
        shard_pair = _sort_in_graph_order(shard_pair)
        ids, copy_counts, shard_ids = (
            shard_pair[name].to_numpy() for name in ("node", "copies", "shard")
        )
        rows_by_shard = [
            np.flatnonzero(shard_ids == shard_id) for shard_id in np.unique(shard_ids)
        ]
        link_counts = np.zeros(len(ids), np.int64)
        labels = np.arange(len(ids))
        has_forward_match = np.zeros(len(ids), bool)
        vectors = self._vectors(shard_pair)
        for query_rows, graph_rows in zip(rows_by_shard, reversed(rows_by_shard)):
            graph = Graph(
                vectors[graph_rows],
                self._layers(shard_pair["neighbours"].take(graph_rows)),
            )
            beam_width = tune_beam_width(
                graph, vectors[query_rows], self.threshold, self.search
            )
            for query_batch in np.array_split(
                query_rows, ceil(len(query_rows) / NODE_BATCH_SIZE)
            ):
                nodes, matches = graph.matches(
                    vectors[query_batch], self.threshold, beam_width
                )
                nodes = graph_rows[nodes]
                forward_matches = matches & (nodes > query_batch[:, None])
                backward_matches = matches & (nodes < query_batch[:, None])
                has_forward_match[query_batch] = forward_matches.any(axis=1)
                link_mask = (
                    forward_matches | backward_matches & ~has_forward_match[nodes]
                )
                link_counts[query_batch] += link_mask @ copy_counts[nodes]
                link_counts[nodes] += copy_counts[query_batch] @ link_mask
                for row_slice in slice_by_size(link_mask.sum(axis=1), _LINK_BATCH_SIZE):
                    row_indices, col_indices = np.nonzero(link_mask[row_slice])
                    labels = merge_component_labels(
                        query_batch[row_slice][row_indices], nodes[col_indices], labels
                    )
        return pa.table(
            {"node": ids, "root": ids[labels], "links": link_counts}
        ).filter(link_counts > 0)

    def _vectors(self, nodes: pa.Table) -> np.ndarray:
        return _l2_normalize(to_padded_matrix(nodes["vector"], self.width))

    def _layers(self, neighbours: pa.ChunkedArray) -> list[np.ndarray]:
        values, sizes = flatten_list_array(neighbours)
        adjacency_lists = values.reshape(-1, 2 * self.search.degree)
        layer_counts = sizes // (2 * self.search.degree)
        return [
            adjacency_lists[
                sizes_to_offsets(layer_counts)[:-1][layer_counts > layer] + layer
            ]
            for layer in reversed(range(layer_counts.max()))
        ]


def _sort_in_graph_order(nodes: pa.Table) -> pa.Table:
    return nodes.take(
        np.lexsort(
            [mix64(nodes["node"].to_numpy().view(np.uint64)), nodes["shard"].to_numpy()]
        )
    )
