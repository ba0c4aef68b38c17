"""Distributed connected components."""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfcast.session import materialize, materialize_and_observe

EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Given (`node`, `root`) edges, map each node to the smallest node in its component, omitting the roots themselves.

    Each iteration contracts the edges of every partition into stars, then applies pointer jumping to
    redirect each edge to its root's root. This converges to a star forest in a logarithmic number of
    iterations. Edges are partitioned by their larger endpoint, so the center of a huge star is not a hot key.
    """
    oriented_edges = edges.where("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    edges, num_edges = materialize_and_observe(oriented_edges)
    while num_edges > edges_per_task:
        stars = materialize(
            edges.repartition(ceil(num_edges / edges_per_task), "node").mapInArrow(
                _contract_edges, EDGE_SCHEMA
            )
        )
        parents = stars.groupBy(col("node").alias("middle")).agg(
            F.min("root").alias("top")
        )
        with_grandparents = stars.join(
            materialize(parents), col("root") == col("middle"), "left"
        )
        edges, num_edges = materialize_and_observe(
            with_grandparents.selectExpr(
                "node", "coalesce(top, root) AS root"
            ).distinct()
        )
        if _is_star_forest(edges):
            return edges
    return materialize(edges.coalesce(1).mapInArrow(_contract_edges, EDGE_SCHEMA))


def merge_component_labels(
    left: np.ndarray, right: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return `labels` updated with new edges between indices. Each label is the smallest index in its component."""
    labels = labels.copy()
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a minimal star forest that links each node to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        merge_component_labels(
            indices[: len(left)], indices[len(left) :], np.arange(len(nodes))
        )
    ]
    return nodes[nodes != roots], roots[nodes != roots]


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield pa.record_batch(
            list(to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())),
            ["node", "root"],
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, has_root)")
    return (
        endpoints.groupBy("node")
        .agg(expr("max(has_root) * count(*) AS edges"))
        .where("edges > 1")
        .count()
        == 0
    )
