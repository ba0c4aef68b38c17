"""Remove byte strings that already occur in an earlier document, using sharded suffix arrays.

A *window* is the first `min_bytes` of a suffix, and its *minimiser* is the smallest hash among its
substrings of half that length. Equal windows have equal minimisers, which is used in two ways:

- A suffix with a unique minimiser cannot match anything, so it is filtered out before sorting.
- The rest are sharded by minimiser. Consecutive suffixes usually share one, so they are shuffled as one
  *excerpt* of their text. To avoid skew, suffixes with a hot minimiser are sharded individually by window.

Each shard's suffix array is built block by block (`suffix_sort`). Suffixes with the same window are
then adjacent, and all except those in the earliest document are removed. Hashes are used only for
routing: every match is verified against the bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from shelfcast.errors import SettingsError
from shelfcast.functions.hashing import GOLDEN_GAMMA, mix64
from shelfcast.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    min_per_run,
    hash_to_range,
)
from shelfcast.llm.corpus import DOC_KEY, Corpus, restore_doc_id
from shelfcast.llm.covers import DifferenceCover
from shelfcast.llm.parcels import PARCEL_SCHEMA, Parcels, coalesce_arrays
from shelfcast.llm.repeats import (
    LOCATION_FIELDS,
    FingerprintedRanges,
    SpanCollector,
    Spans,
    take_doc_keys,
    find_repeated_spans,
    emit_parcels_in_order,
    assign_text_buckets,
)
from shelfcast.llm.suffix_sort import SuffixSorter
from shelfcast.llm.texts import Texts, to_binary_array, sliding_uint64, rebatch_by_bytes

_CLEANED_SCHEMA = "id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
# Hot minimisers are detected from a one-in-N sample of texts, and their number is capped. Neither affects results.
_HOT_SAMPLE_INTERVAL = 128
_MAX_HOT_MINIMISERS = 1_000_000
_WINDOW_BATCH_SIZE = 1 << 15
# Sorting a shard takes several times the memory of its excerpts, so shards are this many times smaller than normal buckets.
_SORT_HEADROOM_FACTOR = 4


def remove_duplicate_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    block_suffixes: int = 1 << 16,
    hot_excerpts: int = 50_000,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the maximal `removed` spans as
    half-open ranges of UTF-8 bytes, and the `kept` bytes, which may split a multi-byte character.
    `block_suffixes` is the number of suffixes sorted at once, and `hot_excerpts` is the occurrence
    threshold at which a minimiser is split across shards. Neither changes the result.

    Substrings are matched against the original input and never span documents. Rows with the same id,
    including duplicate rows, are not deduplicated against each other, and a null id sorts last. A null text is
    treated as empty, texts are never truncated, empty input gives empty output, and other columns are ignored.
    """
    if min_bytes < 1:
        raise SettingsError("a repeated string needs at least one byte")
    spark = docs.sparkSession
    corpus = Corpus.of(docs)
    windows = _MinimiserWindows(min_bytes)
    estimated_runs = 2 * corpus.total_bytes / (windows.choices + 1)
    candidates_df = corpus.originals().join(
        find_repeated_spans(corpus.originals(), windows.marks, estimated_runs).hint(
            "merge"
        ),
        DOC_KEY,
    )
    excerpt_dtype = np.dtype(
        [
            *LOCATION_FIELDS,
            ("settled", "?"),
            ("bytes", "u1", windows.choices + min_bytes - 1),
        ]
    )
    shards = _SuffixShards(
        windows,
        Parcels.planned(spark, excerpt_dtype, estimated_runs * _SORT_HEADROOM_FACTOR),
        SpanCollector.planned(spark, estimated_runs),
        _find_hot_minimisers(corpus.texts, windows, hot_excerpts),
        block_suffixes,
    )
    duplicates_df = shards.parcels.per_bucket(
        emit_parcels_in_order(candidates_df, shards.send),
        shards.seen_before,
        PARCEL_SCHEMA,
    )
    joined_df = corpus.rows().join(
        shards.collector.spans(duplicates_df).hint("merge"), DOC_KEY, "left"
    )
    cleaned_df = joined_df.mapInArrow(windows.remove, _CLEANED_SCHEMA)
    return cleaned_df.select(
        restore_doc_id(col("id")).alias("doc_id"), *cleaned_df.columns[1:]
    )


@dataclass(frozen=True)
class _MinimiserWindows:
    size: int

    @property
    def gram(self) -> int:
        """The n-gram length for minimisers: half a window, rounded down to a multiple of 8 bytes where possible."""
        return self.size // 16 * 8 or min(self.size, 8)

    @property
    def choices(self) -> int:
        return self.size - self.gram + 1

    def marks(self, batch: pa.RecordBatch) -> FingerprintedRanges:
        return self.runs(Texts.of(batch["text"]))

    def runs(self, texts: Texts) -> FingerprintedRanges:
        """Return the maximal runs of consecutive windows that share a minimiser."""
        is_text_start = np.zeros(len(texts.data), bool)
        is_text_start[texts.starts] = True
        starts, minimisers = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for offset in range(0, len(texts.data) - self.size + 1, _WINDOW_BATCH_SIZE):
            min_hashes = self._minimisers(
                texts.data[offset : offset + _WINDOW_BATCH_SIZE + self.size - 1]
            )
            run_starts = np.flatnonzero(
                run_start_mask(min_hashes)
                | is_text_start[offset : offset + len(min_hashes)]
            )
            starts.append(offset + run_starts)
            minimisers.append(min_hashes[run_starts])
        starts, minimisers = np.concatenate(starts), np.concatenate(minimisers)
        is_run_start = run_start_mask(minimisers) | is_text_start[starts]
        starts, minimisers = starts[is_run_start], minimisers[is_run_start]
        rows = np.searchsorted(texts.starts, starts, "right") - 1
        local_starts = starts - texts.starts[rows]
        sizes = np.minimum(
            np.diff(starts, append=len(texts.data)),
            texts.sizes[rows] - self.size + 1 - local_starts,
        )
        return FingerprintedRanges(
            *(
                column[sizes > 0]
                for column in (rows, local_starts, sizes, mix64(minimisers))
            )
        )

    def remove(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            texts = Texts.of(batch["text"])
            is_duplicate = (batch["id"].to_numpy() > batch["first_id"].to_numpy()) & (
                texts.sizes >= self.size
            )
            spans = Spans.of(batch).with_whole(is_duplicate, texts.sizes)
            text_offsets = texts.starts[spans.rows]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_bytes": texts.sizes,
                    "n_removed": spans.totals(len(batch)),
                    "removed": spans.by_row(len(batch)),
                    "kept": texts.without(
                        text_offsets + spans.starts, text_offsets + spans.ends
                    ),
                }
            )

    def _minimisers(self, data: np.ndarray) -> np.ndarray:
        packed_bytes = sliding_uint64(data, "<u8") << 8 * max(8 - self.gram, 0)
        hashes = np.ones(len(data) - self.gram + 1, np.uint64)
        for offset in range(0, self.gram, 8):
            hashes ^= hashes >> 32
            hashes += packed_bytes[offset : offset + len(hashes)]
            hashes *= GOLDEN_GAMMA
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes


def _find_hot_minimisers(
    texts_df: DataFrame, windows: _MinimiserWindows, hot_excerpts: int
) -> np.ndarray:
    def estimate_excerpt_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for runs in map(windows.marks, rebatch_by_bytes(batches)):
            excerpt_counts = -(-runs.sizes // windows.choices)
            yield pa.record_batch(
                {
                    "minimiser": runs.hashes.view(np.int64),
                    "excerpts": excerpt_counts * _HOT_SAMPLE_INTERVAL,
                }
            )

    sample_df = texts_df.where(
        xxhash64(*DOC_KEY) % _HOT_SAMPLE_INTERVAL == 0
    ).mapInArrow(estimate_excerpt_counts, "minimiser long, excerpts long")
    totals_df = sample_df.groupBy("minimiser").agg(F.sum("excerpts").alias("excerpts"))
    hot_df = (
        totals_df.where(col("excerpts") >= hot_excerpts)
        .orderBy(desc("excerpts"))
        .limit(_MAX_HOT_MINIMISERS)
    )
    return hot_df.toArrow()["minimiser"].to_numpy().view(np.uint64)


@dataclass(frozen=True)
class _SuffixShards:
    """Shards suffixes as excerpts: records of `size` consecutive suffixes from `start`, with the `bytes` their windows cover."""

    windows: _MinimiserWindows
    parcels: Parcels
    collector: SpanCollector
    hot: np.ndarray
    block_suffixes: int

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deduplicate excerpts map-side and pack them. Copies from later documents are marked `settled` and bucketed by text."""
        for excerpts in coalesce_arrays(self._all_excerpts(batches)):
            _, group_ids, min_doc_ids = _deduplicate_excerpts(excerpts)
            duplicate_indices = np.flatnonzero(excerpts["id"] > min_doc_ids[group_ids])
            (
                excerpts["settled"][duplicate_indices],
                excerpts["bytes"][duplicate_indices],
            ) = (True, 0)
            excerpts["bucket"][duplicate_indices] = assign_text_buckets(
                excerpts.take(duplicate_indices), self.parcels.buckets
            )
            yield self.parcels.pack(excerpts)

    def seen_before(self, shard: np.ndarray) -> pa.RecordBatch:
        """Return the byte ranges covered by the shard's windows that also occur in an earlier document."""
        excerpts = shard.compress(~shard["settled"])
        unique_indices, group_ids, min_doc_ids = _deduplicate_excerpts(excerpts)
        suffix_min_ids = self._earliest_holders(
            excerpts.take(unique_indices), min_doc_ids
        )
        suffix_indices = concat_ranges(
            sizes_to_offsets(excerpts["size"][unique_indices])[group_ids],
            excerpts["size"],
        )
        rows = segment_ids(excerpts["size"])
        offsets = concat_ranges(0, excerpts["size"])
        is_duplicate = suffix_min_ids[suffix_indices] < excerpts["id"][rows]
        runs = Spans.covering(
            rows[is_duplicate], offsets[is_duplicate], offsets[is_duplicate] + 1
        )
        matches = excerpts.take(runs.rows)
        matches["start"], matches["size"] = (
            matches["start"] + runs.starts,
            runs.ends - runs.starts,
        )
        locations = np.concatenate([matches, shard.compress(shard["settled"])])
        locations["size"] += self.windows.size - 1
        return self.collector.pack(locations)

    def _earliest_holders(
        self, excerpts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return, for each suffix of the excerpts, the smallest document id among suffixes with the same window."""
        window = self.windows.size
        lengths = excerpts["size"] + self.windows.size - 1
        sorter = SuffixSorter(
            excerpts["bytes"][self._filled(lengths)],
            DifferenceCover.within(2 * window // 3),
        )
        positions = concat_ranges(sizes_to_offsets(lengths)[:-1], excerpts["size"])
        min_doc_ids = np.repeat(doc_ids, excerpts["size"])
        for block in sorter.blocks(positions, self.block_suffixes, window):
            matches_previous = sorter.agree(
                positions[block[:-1]], positions[block[1:]], window
            )
            min_doc_ids[block] = min_per_run(
                min_doc_ids[block], np.concatenate([[True], ~matches_previous])
            )
        return min_doc_ids

    def _all_excerpts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in rebatch_by_bytes(batches):
            texts = Texts.of(batch["text"])
            yield from (
                self._excerpts(batch, texts, spans)
                for spans in Spans.of(batch).in_portions(_WINDOW_BATCH_SIZE)
            )

    def _excerpts(
        self, batch: pa.RecordBatch, texts: Texts, spans: Spans
    ) -> np.ndarray:
        text_offsets = texts.starts[spans.rows]
        window = self.windows.size
        regions = Texts.of(
            texts.excerpts(
                text_offsets + spans.starts, text_offsets + spans.ends + window - 1
            )
        )
        runs = self.windows.runs(regions)
        is_hot = np.isin(runs.hashes, self.hot)
        max_sizes = np.where(is_hot, 1, self.windows.choices)
        excerpt_counts = -(-runs.sizes // max_sizes)
        run_ids = segment_ids(excerpt_counts)
        region_ids = runs.rows[run_ids]
        run_offsets = concat_ranges(0, excerpt_counts) * max_sizes[run_ids]
        starts = runs.starts[run_ids] + run_offsets
        sizes = np.minimum(runs.sizes[run_ids] - run_offsets, max_sizes[run_ids])
        byte_mask = self._filled(sizes + window - 1)
        width = byte_mask.shape[1]
        content = (
            sliding_window_view(np.pad(regions.data, (0, width)), width)[
                regions.starts[region_ids] + starts
            ]
            * byte_mask
        )
        shard_keys = runs.hashes[run_ids]
        shard_keys[is_hot[run_ids]] = mix64(
            content[is_hot[run_ids]] @ mix64(np.arange(1, width + 1, dtype=np.uint64))
        )
        return self.parcels.records(
            hash_to_range(shard_keys, self.parcels.buckets),
            start=spans.starts[region_ids] + starts,
            size=sizes,
            bytes=content,
            **take_doc_keys(batch, spans.rows[region_ids]),
        )

    def _filled(self, lengths: np.ndarray) -> np.ndarray:
        return np.arange(self.parcels.dtype["bytes"].itemsize) < lengths[:, None]


def _deduplicate_excerpts(
    excerpts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal excerpts. Return one excerpt index per group, each excerpt's group id, and each group's smallest document id."""
    content = np.column_stack(
        [excerpts["bytes"], excerpts["size"].copy().view(np.uint8).reshape(-1, 4)]
    )
    encoded = to_binary_array(
        content.ravel(), np.full(len(content), content.shape[1])
    ).dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    unique_indices = np.zeros(len(encoded.dictionary), np.int64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    min_doc_ids = excerpts["id"][unique_indices]
    np.minimum.at(min_doc_ids, group_ids, excerpts["id"].copy())
    return unique_indices, group_ids, min_doc_ids
