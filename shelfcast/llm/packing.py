"""Pack sequences of similar length into batches, using length buckets that minimize padding."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    get,
    greatest,
    inline,
    lit,
    size,
    substring,
    xxhash64,
)

from shelfcast.errors import SettingsError
from shelfcast.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    to_list_array,
)
from shelfcast.llm.corpus import DOC_KEY, restore_doc_id, doc_key_columns
from shelfcast.llm.sampling import with_exclusive_running_total
from shelfcast.llm.texts import Texts, map_texts, to_utf8_bytes
from shelfcast.llm.tokens import TOKENIZE_BATCH_BYTES, Tokenizer, whole_words
from shelfcast.session import materialize


def pack_batches(
    docs: DataFrame,
    tokenizer: Tokenizer = whole_words,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Pack all documents into padded batches of at most `token_budget` tokens.

    Documents longer than `max_length` are split at word boundaries into pieces that concatenate to
    the original text. The boundaries of up to `buckets` buckets are chosen from the histogram of piece
    lengths. Each bucket's batches are filled in seeded random order, so only its last batch can be partial.

    Returns one row per piece: `batch_id`, `slot` (position in the batch), `bucket`, the bucket's
    `padded_length`, `doc_id`, `piece` (index in the document), `n_tokens` and `text`. Indices are zero-based.

    Null or empty text produces one piece with no tokens. Duplicate rows are packed individually, and
    ids may be null or non-unique. The result is independent of row order and partitioning. Empty
    input returns no rows, and extra columns are ignored.
    """
    if not 4 <= max_length <= token_budget or buckets < 1:
        raise SettingsError(
            "packing needs a bucket, and a greatest length from 4 tokens up to the token budget"
        )
    split_df = docs.select(
        *doc_key_columns(docs), inline(_pieces(docs["text"], tokenizer, max_length))
    )
    pieces_df = materialize(_with_duplicate_index(split_df))
    histogram = sorted(
        pieces_df.groupBy(greatest("n_tokens", lit(1))).count().collect()
    ) or [(1, 0)]
    lengths, counts = np.array(histogram).T
    boundaries = find_optimal_boundaries(lengths, counts, buckets)
    batch_sizes = token_budget // boundaries
    batch_counts = -(
        -np.bincount(np.searchsorted(boundaries, lengths), counts).astype(np.int64)
        // batch_sizes
    )

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return get(lit(values.tolist()), col("bucket"))

    bucket = size(
        F.filter(lit(boundaries.tolist()), lambda boundary: boundary < col("n_tokens"))
    )
    piece_key = [*DOC_KEY, "piece", "repeat"]
    bucketed_df = pieces_df.withColumns(
        {"bucket": bucket, "draw": xxhash64(lit(seed), *piece_key)}
    )
    ranked_df = with_exclusive_running_total(
        bucketed_df, int(counts.sum()), ["bucket"], ["draw", *piece_key], lit(1)
    )
    texts_df = docs.select(
        *doc_key_columns(docs), to_utf8_bytes(docs["text"]).alias("text")
    ).dropDuplicates(DOC_KEY)
    batch_index_in_bucket = call_function(
        "div", col("before"), lookup_by_bucket(batch_sizes)
    )
    return ranked_df.join(texts_df, DOC_KEY).select(
        (
            lookup_by_bucket(sizes_to_offsets(batch_counts)) + batch_index_in_bucket
        ).alias("batch_id"),
        (col("before") % lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        restore_doc_id(col("id")).alias("doc_id"),
        "piece",
        "n_tokens",
        substring("text", col("start") + 1, col("size")).cast("string").alias("text"),
    )


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Return up to `buckets` upper bounds that minimize padding for a histogram sorted by ascending length.

    Uses dynamic programming: `min_cost[b, n]` is the minimum padded token count for the first n
    lengths in b buckets. Ties are broken in favor of lower boundaries.
    """
    buckets = min(buckets, len(lengths))
    cum_counts = sizes_to_offsets(counts)
    min_cost = np.full((buckets + 1, len(cum_counts)), np.iinfo(np.int64).max // 2)
    min_cost[0, 0], backpointers = 0, np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (cum_counts[end] - cum_counts[:end])
        min_cost[1:, end], backpointers[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )
    ends = [len(lengths)]
    for bucket in range(buckets, 1, -1):
        ends.insert(0, backpointers[bucket, ends[0]])
    return lengths[np.array(ends) - 1]


def _with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add a `repeat` index that distinguishes duplicate rows, by counting them and re-expanding in chunks of 4096."""
    chunks_df = (
        df.groupBy(df.columns)
        .count()
        .selectExpr("*", "explode(sequence(1, count, 4096)) AS first")
    )
    return chunks_df.selectExpr(
        *df.columns, "explode(sequence(first, least(first + 4095, count))) AS repeat"
    )


def _pieces(text: Column, tokenizer: Tokenizer, max_length: int) -> Column:
    """Split each text into pieces with a byte `start` and `size`, greedily filling each piece with segments."""

    def split_texts(texts: Texts) -> pa.Array:
        segments = tokenizer(texts, max_length)
        split_points = []
        piece_counts = np.ones(len(texts.sizes), np.int64)
        token_offsets = segments.tokens
        for row in np.flatnonzero(segments.tokens_per_text() > max_length):
            first, end = segments.firsts[row : row + 2]
            while (
                first := np.searchsorted(
                    token_offsets, token_offsets[first] + max_length, "right"
                )
                - 1
            ) < end:
                split_points.append(first)
                piece_counts[row] += 1
        rows = segment_ids(piece_counts)
        piece_index = concat_ranges(0, piece_counts)
        first_segments = segments.firsts[rows]
        non_first = np.flatnonzero(piece_index)
        first_segments[non_first] = split_points
        starts = np.zeros_like(piece_index)
        ends = texts.sizes[rows]
        starts[non_first] = ends[non_first - 1] = (
            segments.starts[first_segments[non_first]] - texts.starts[rows[non_first]]
        )
        fields = [
            piece_index,
            np.diff(token_offsets[first_segments], append=token_offsets[-1]),
            starts,
            ends - starts,
        ]
        names = ["piece", "n_tokens", "start", "size"]
        return to_list_array(
            pa.StructArray.from_arrays(
                [field.astype(np.int32) for field in fields], names
            ),
            piece_counts,
        )

    return map_texts(
        split_texts,
        "array<struct<piece: int, n_tokens: int, start: int, size: int>>",
        text,
        TOKENIZE_BATCH_BYTES,
    )
