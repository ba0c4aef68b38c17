"""Helpers for embeddings as Spark columns and as NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

from shelfcast.llm.arrays import flatten_list_array


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and all its values are finite. Spark orders NaN above infinity, so NaN also fails."""
    return coalesce(
        forall(vector, lambda value: F.abs(value) < float("inf")), lit(False)
    )


def deduplicate_vectors(embeddings: DataFrame, vector: Column) -> DataFrame:
    """Return one `vector` per `vec_id`, keeping the maximum among duplicates. Rows with a null ID are dropped."""
    vectors_df = embeddings.select(
        embeddings["vec_id"].cast("long"), vector.alias("vector")
    )
    return (
        vectors_df.where("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray,
    width: int | None = None,
    dtype: type = np.float64,
) -> np.ndarray:
    """Return a matrix with one row per list, zero-padded to `width` (by default, the length of the longest list)."""
    values, sizes = flatten_list_array(lists)
    matrix = np.zeros(
        (len(sizes), sizes.max(initial=0) if width is None else width), dtype
    )
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix
