"""Exact top-k inner product search over an index keyed by nearest pivot and distance, based on iDistance.

The vectors assigned to a pivot are sorted by distance to it and split into *cells* (one per row),
and each cell into *annuli*. By the triangle inequality, the distance between a query and a vector is
at least the difference of their pivot distances, which gives an upper bound on their inner product.
A query first searches its home cell and uses the k-th score there to prune cells with a lower upper
bound. In each remaining cell it scans the annuli nearest first, stopping once the upper bound falls
below the current k-th score.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.errors import SettingsError
from shelfcast.llm.arrays import run_start_mask, concat_ranges, to_list_array
from shelfcast.llm.sampling import bounded_sample
from shelfcast.llm.vectors import deduplicate_vectors, to_padded_matrix
from shelfcast.operators.joins import lookup_join
from shelfcast.session import materialize_and_observe

_ASSIGNED_VECTOR_SCHEMA = "vec_id long, vector array<long>, square double"
_CELL_SCHEMA = """pivot long, nearest double, farthest double, longest_square double,
    members array<struct<vec_id: long, vector: array<long>, distance: double>>"""
# Up to this squared norm, every inner product fits in a 64-bit integer.
_MAX_SQUARED_NORM = 2.0**62
# Relative tolerance added to upper bounds, well above any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9
_NO_SCORE = -(2**63)
_ANNULUS_SIZE = 256
_QUERY_BATCH_SIZE = 2048
_KMEANS_ITERATIONS = 10


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by `scale` and round down. Returns null if any is null, non-finite or too large."""
    scaled = transform(vector, lambda value: value.cast("double") * scale)
    in_range = forall(scaled, lambda value: F.abs(value) < 2.0**62)
    return when(in_range, transform(scaled, lambda value: floor(value)))


@dataclass(frozen=True)
class PivotIndex:
    """An index of the integer vectors in `embedding`, keyed by `vec_id`. Queries use the same two columns.

    A row is dropped if its id, vector or any component is null, or if its norm is at least 2^31,
    which could overflow scores. Rows are deduplicated by id, keeping the greatest vector. Shorter
    vectors are zero-padded. An empty index or query set returns no rows, and extra columns are
    ignored.
    """

    pivots: np.ndarray
    cells: DataFrame
    cell_count: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        pivots: int = 64,
        sample_rows: int = 8192,
        cell_size: int = 4096,
    ) -> "PivotIndex":
        """Index all rows. Pivots are k-means centroids of up to `sample_rows` rows and only affect performance."""
        vectors_df, (count, dim) = materialize_and_observe(
            _prepare_vectors(embeddings), "struct(count(*), max(size(vector)))"
        )
        sample = to_padded_matrix(
            bounded_sample(vectors_df, count, sample_rows).toArrow()["vector"], dim or 1
        )
        centroids = _fit_centroids(sample, pivots)
        assigned_df = vectors_df.mapInArrow(
            partial(_assign_to_pivots, centroids),
            f"{_ASSIGNED_VECTOR_SCHEMA}, pivot long, distance double",
        )
        # Include the id in the partition key so that a large group of identical vectors is split across tasks.
        key = ["pivot", "distance", "vec_id"]
        cells_df = (
            assigned_df.repartitionByRange(*key)
            .sortWithinPartitions(*key)
            .mapInArrow(partial(_split_into_cells, cell_size), _CELL_SCHEMA)
        )
        return cls(
            centroids,
            *materialize_and_observe(
                cells_df.withColumn("cell", monotonically_increasing_id())
            ),
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top `k` matches, excluding its own id: `query_id`, 1-based `rank`, `vec_id` and `score`.

        Ties are broken by ascending `vec_id`.
        """
        return self._best(self.visits(queries, k), k)

    def visits(self, queries: DataFrame, k: int) -> DataFrame:
        """Return one row per query and candidate `cell` that could contain a score of at least the query's `floor`."""
        if k < 1:
            raise SettingsError("a search needs a k of at least 1")
        truncated_df = _prepare_vectors(queries).withColumn(
            "vector", F.slice("vector", 1, self.pivots.shape[1])
        )
        distances_df = truncated_df.mapInArrow(
            partial(_compute_pivot_distances, self.pivots),
            f"{_ASSIGNED_VECTOR_SCHEMA}, distances array<double>",
        )
        queries, count = materialize_and_observe(
            distances_df.withColumnRenamed("vec_id", "query_id")
        )
        queries = queries.withColumn(
            "block", pmod(xxhash64("query_id"), lit(count // _QUERY_BATCH_SIZE + 1))
        )
        min_distance = expr("greatest(distance - farthest, nearest - distance, 0)")

        home_cells_df = queries.withColumn("distance", array_min("distances"))
        home_cells_df = home_cells_df.withColumn(
            "pivot", array_position("distances", col("distance")) - 1
        ).drop("distances")
        home_cells_df = self._with_cells(home_cells_df)
        cell_rank = row_number().over(
            Window.partitionBy("query_id").orderBy(
                min_distance, xxhash64("query_id", "cell")
            )
        )
        home_cells_df = home_cells_df.withColumns(
            {"closeness": cell_rank, "floor": lit(_NO_SCORE)}
        ).where("closeness = 1")
        thresholds_df = (
            self._best(home_cells_df, k)
            .where(col("rank") == k)
            .selectExpr("query_id", "score AS floor")
        )

        bounded_df = queries.join(thresholds_df, "query_id", "left").withColumn(
            "floor", coalesce("floor", lit(_NO_SCORE))
        )
        query_pivots_df = bounded_df.select(
            "*", posexplode("distances").alias("pivot", "distance")
        ).drop("distances")
        upper_bound = _inner_product_upper_bound(
            col("square") + col("longest_square"),
            min_distance,
            col("distance") + col("farthest"),
        )
        return self._with_cells(query_pivots_df).where(upper_bound >= col("floor"))

    def _with_cells(self, queries: DataFrame) -> DataFrame:
        """Join each row to the bounds of every cell of its `pivot`."""
        queries = queries.withColumn("pivot", col("pivot").cast("long"))
        return lookup_join(
            queries, self.cells.drop("members"), ["pivot"], self.cell_count, "inner"
        )

    def _best(self, candidates_df: DataFrame, k: int) -> DataFrame:
        query_list = collect_list(
            struct("query_id", "vector", "square", "distance", "floor")
        ).alias("visitors")
        cell_queries_df = (
            candidates_df.groupBy("cell", "block")
            .agg(query_list)
            .join(self.cells.hint("merge"), "cell")
        )
        matches_df = cell_queries_df.mapInArrow(
            partial(_search_cells, k), "query_id long, vec_id long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)


def _inner_product_upper_bound[Number: (Column, np.ndarray)](
    sq_norm_sum: Number, min_distance: Number, max_distance: Number
) -> Number:
    """Bound the inner product of two vectors, given the sum of their squared norms and their minimum distance."""
    return (sq_norm_sum - min_distance * min_distance) / 2 + _ROUNDING_TOLERANCE * (
        sq_norm_sum + max_distance * max_distance
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    def squared_norm(vector: Column) -> Column:
        return aggregate(
            vector, lit(0.0), lambda acc, value: acc + value.cast("double") * value
        )

    vector = embeddings["embedding"].cast("array<long>")
    vectors_df = deduplicate_vectors(
        embeddings.where(squared_norm(vector) < _MAX_SQUARED_NORM), vector
    )
    return vectors_df.withColumn("square", squared_norm(col("vector")))


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin(np.sum(centroids**2, axis=1) - 2 * vectors @ centroids.T, axis=1)


def _fit_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = sample[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _find_nearest_centroids(sample, centroids)
        centroids = np.array(
            [sample[nearest == cluster].mean(axis=0) for cluster in np.unique(nearest)]
        )
    return centroids


def _assign_to_pivots(
    pivots: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = to_padded_matrix(batch["vector"], pivots.shape[1])
        nearest = _find_nearest_centroids(vectors, pivots)
        distances = np.linalg.norm(vectors - pivots[nearest], axis=1)
        yield batch.append_column("pivot", pa.array(nearest)).append_column(
            "distance", pa.array(distances)
        )


def _compute_pivot_distances(
    pivots: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = to_padded_matrix(batch["vector"], pivots.shape[1])
        distances = np.column_stack(
            [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
        )
        yield batch.append_column(
            "distances",
            to_list_array(distances.ravel(), np.full(len(batch), len(pivots))),
        )


def _split_into_cells(
    cell_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pivots, distances, sq_norms = (
            batch[name].to_numpy() for name in ("pivot", "distance", "square")
        )
        starts = np.flatnonzero(
            run_start_mask(pivots, np.arange(len(batch)) // cell_size)
        )
        members = batch.select(["vec_id", "vector", "distance"]).to_struct_array()
        yield pa.record_batch(
            {
                "pivot": pivots[starts],
                "nearest": distances[starts],
                "farthest": np.maximum.reduceat(distances, starts),
                "longest_square": np.maximum.reduceat(sq_norms, starts),
                "members": to_list_array(members, np.diff(starts, append=len(batch))),
            }
        )


def _search_cells(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, members, max_sq_norm in zip(
            batch["visitors"], batch["members"], batch["longest_square"]
        ):
            yield _search_cell(queries.values, members.values, max_sq_norm.as_py(), k)


def _search_cell(
    queries: pa.StructArray, members: pa.StructArray, max_sq_norm: float, k: int
) -> pa.RecordBatch:
    query_ids, sq_norms, distances, thresholds = (
        queries.field(name).to_numpy()
        for name in ("query_id", "square", "distance", "floor")
    )
    member_ids = members.field("vec_id").to_numpy()
    radii = members.field("distance").to_numpy()
    # Matrix multiplication is much faster in float64 than in int64, and is exact as long as no sum exceeds 2^53.
    exact_dtype = np.float64 if sq_norms.max() * max_sq_norm < 2.0**104 else np.int64
    all_vectors = pa.concat_arrays(
        [side.field("vector").cast(pa.list_(pa.int64())) for side in (queries, members)]
    )
    query_vectors, member_vectors = np.split(
        to_padded_matrix(all_vectors, dtype=exact_dtype), [len(queries)]
    )

    edges = np.append(np.arange(0, len(member_ids), _ANNULUS_SIZE), len(member_ids))
    annuli = [slice(*bounds) for bounds in pairwise(edges)]
    min_distances = np.maximum(
        distances[:, None] - radii[edges[1:] - 1],
        radii[edges[:-1]] - distances[:, None],
    ).clip(0)
    upper_bounds = _inner_product_upper_bound(
        sq_norms[:, None] + max_sq_norm,
        np.sort(min_distances),
        distances[:, None] + radii[-1],
    )
    top_scores = np.tile(thresholds[:, None], k)
    top_k = np.empty((3, 0), np.int64)
    for next_annulus, upper_bound in zip(np.argsort(min_distances).T, upper_bounds.T):
        is_active = upper_bound >= top_scores[:, 0]
        candidates = [top_k]
        if not is_active.any():
            break
        for annulus_index in np.unique(next_annulus[is_active]):
            rows = np.flatnonzero(is_active & (next_annulus == annulus_index))
            annulus = annuli[annulus_index]
            not_self = query_ids[rows, None] != member_ids[annulus]
            scores = np.where(
                not_self,
                (query_vectors[rows] @ member_vectors[annulus].T).astype(np.int64),
                _NO_SCORE,
            )
            top_scores[rows] = np.partition(np.hstack([top_scores[rows], scores]), -k)[
                :, -k:
            ]
            row, column = np.nonzero(not_self & (scores >= top_scores[rows, :1]))
            candidates.append(
                np.stack([rows[row], member_ids[annulus][column], scores[row, column]])
            )
        top_k = np.hstack(candidates)
        top_k = top_k[
            :,
            np.lexsort([top_k[1], -top_k[2], top_k[0]])[
                concat_ranges(0, np.bincount(top_k[0])) < k
            ],
        ]
    return pa.record_batch(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )
