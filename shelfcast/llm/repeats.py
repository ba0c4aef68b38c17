"""Find the ranges in a corpus whose fingerprints occur more than once, without generating pairs."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.hashing import GOLDEN_GAMMA, mix64
from shelfcast.llm.arrays import (
    run_start_mask,
    flatten_list_array,
    segment_ids,
    slice_by_size,
    concat_ranges,
    hash_to_range,
    to_list_array,
)
from shelfcast.llm.corpus import DOC_KEY
from shelfcast.llm.parcels import PARCEL_SCHEMA, Parcels, coalesce_arrays
from shelfcast.llm.texts import rebatch_by_bytes

# Record fields that identify a range within one text.
LOCATION_FIELDS = [
    ("start", "i4"),
    ("size", "i4"),
    ("bucket", "i4"),
    ("id", "i8"),
    ("version", "i8"),
]
_FILTER_SLOTS = 1 << 22


class Spans(NamedTuple):
    """Sorted, disjoint, half-open ranges within the texts of a batch. `rows` holds each range's row index."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Spans":
        """Build spans from the list columns `starts` and `ends`."""
        (starts, counts), (ends, _) = flatten_list_array(
            batch["starts"]
        ), flatten_list_array(batch["ends"])
        return cls(segment_ids(counts), starts.astype(np.int64), ends.astype(np.int64))

    @classmethod
    def covering(
        cls, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Spans":
        """Merge overlapping and adjacent ranges into maximal spans."""
        start_keys = np.sort(rows << 32 | starts)
        end_keys = np.sort(rows << 32 | ends)
        is_start = start_keys > np.concatenate([[-1], end_keys])[:-1]
        return cls(
            start_keys[is_start] >> 32,
            start_keys[is_start] & 0xFFFFFFFF,
            end_keys[np.roll(is_start, -1)] & 0xFFFFFFFF,
        )

    def with_whole(self, mask: np.ndarray, sizes: np.ndarray) -> "Spans":
        """Return these spans merged with a full-length span for each text selected by `mask`."""
        rows = np.flatnonzero(mask)
        return self.covering(
            *map(np.append, self, (rows, np.zeros_like(rows), sizes[rows]))
        )

    def in_portions(self, chunk_size: int) -> Iterator["Spans"]:
        """Split and group the ranges into chunks that each cover about `chunk_size` positions."""
        counts = -((self.starts - self.ends) // chunk_size)
        span_ids = segment_ids(counts)
        starts = self.starts[span_ids] + chunk_size * concat_ranges(0, counts)
        ends = np.minimum(starts + chunk_size, self.ends[span_ids])
        return (
            Spans(self.rows[span_ids[chunk]], starts[chunk], ends[chunk])
            for chunk in slice_by_size(ends - starts, chunk_size)
        )

    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and offset of every covered position."""
        sizes = self.ends - self.starts
        return np.repeat(self.rows, sizes), concat_ranges(self.starts, sizes)

    def by_row(self, row_count: int) -> pa.ListArray:
        """Group the spans by row into a column of type `array<struct<start: long, end: long>>`."""
        pairs = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return to_list_array(pairs, np.bincount(self.rows, minlength=row_count))

    def totals(self, row_count: int) -> np.ndarray:
        return np.bincount(self.rows, self.ends - self.starts, row_count).astype(
            np.int64
        )


class FingerprintedRanges(NamedTuple):
    """Ranges within the texts of a batch, each with a fingerprint. `checks` holds a second, independent fingerprint."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray | int
    hashes: np.ndarray
    checks: np.ndarray | None = None


@dataclass(frozen=True)
class SpanCollector:
    """Shuffles the ranges found by all tasks so that they are grouped by text."""

    parcels: Parcels

    @classmethod
    def planned(cls, spark: SparkSession, max_ranges: float) -> "SpanCollector":
        return cls(Parcels.planned(spark, np.dtype(LOCATION_FIELDS), max_ranges))

    def pack(self, places: np.ndarray) -> pa.RecordBatch:
        fields = {name: places[name] for name in ("start", "size", *DOC_KEY)}
        return self.parcels.pack(
            self.parcels.records(
                assign_text_buckets(places, self.parcels.buckets), **fields
            )
        )

    def spans(self, packed_df: DataFrame) -> DataFrame:
        """Return one row per text that has ranges, with its key and the `starts` and `ends` of its merged spans."""
        return self.parcels.per_bucket(
            packed_df,
            _merge_spans,
            "id long, version long, starts array<int>, ends array<int>",
        )


def assign_text_buckets(places: np.ndarray, num_buckets: int) -> np.ndarray:
    return hash_to_range(
        mix64((places["id"] ^ places["version"]).view(np.uint64)), num_buckets
    )


def take_doc_keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, np.ndarray]:
    return {name: batch[name].to_numpy()[rows] for name in DOC_KEY}


def find_repeated_spans(
    texts_df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], FingerprintedRanges],
    expected_ranges: float,
    checked: bool = False,
) -> DataFrame:
    """Return, for each text, the spans covered by ranges whose fingerprint occurs more than once.

    There are no false negatives. Ranges are compared by bucket plus 32 more hash bits, so about one
    unique range in 3,000 is a false positive, which is acceptable for a prefilter. If `checked`, the
    64-bit `checks` replace those 32 bits, and the rate drops to one in 10^13.

    Duplicates within a task are resolved map-side, and only one range per fingerprint is sent to its
    bucket. This prevents bucket skew, even when a passage appears in every document.
    """
    dtype = np.dtype(
        [("key", "u8" if checked else "u4"), *LOCATION_FIELDS, ("settled", "?")]
    )
    parcels = Parcels.planned(texts_df.sparkSession, dtype, expected_ranges)
    collector = SpanCollector.planned(texts_df.sparkSession, expected_ranges)

    def build_records(batch: pa.RecordBatch) -> np.ndarray:
        ranges = fingerprint_fn(batch)
        bucket = hash_to_range(ranges.hashes, parcels.buckets)
        key = ranges.checks if checked else ranges.hashes
        return parcels.records(
            bucket,
            key=key,
            start=ranges.starts,
            size=ranges.sizes,
            **take_doc_keys(batch, ranges.rows)
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in coalesce_arrays(map(build_records, rebatch_by_bytes(batches))):
            yield parcels.pack(_combine_locally(records, parcels.buckets))

    def keep_repeated(records: np.ndarray) -> pa.RecordBatch:
        return collector.pack(
            records.compress(
                records["settled"] | _duplicate_mask(records["key"].copy())
            )
        )

    return collector.spans(
        parcels.per_bucket(
            emit_parcels_in_order(texts_df, pack_partition),
            keep_repeated,
            PARCEL_SCHEMA,
        )
    )


def emit_parcels_in_order(
    texts_df: DataFrame,
    pack_fn: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Apply `pack_fn` to each partition, sorted by document key so that a retried task routes records identically."""
    return texts_df.sortWithinPartitions(DOC_KEY).mapInArrow(pack_fn, PARCEL_SCHEMA)


def _combine_locally(records: np.ndarray, num_buckets: int) -> np.ndarray:
    fingerprints = records["bucket"].astype(np.uint64) * GOLDEN_GAMMA + records["key"]
    duplicate_indices = np.flatnonzero(_duplicate_mask(fingerprints))
    records["settled"][duplicate_indices] = True
    redundant_indices = np.delete(
        duplicate_indices,
        np.unique(fingerprints[duplicate_indices], return_index=True)[1],
    )
    records["bucket"][redundant_indices] = assign_text_buckets(
        records.take(redundant_indices), num_buckets
    )
    records["key"][redundant_indices] = 0
    return records


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[~run_start_mask(sorted_keys)]
    # Prefilter on the low bits of the duplicate keys so that most keys skip the binary search.
    prefilter = np.zeros(_FILTER_SLOTS, bool)
    prefilter[duplicate_keys & (_FILTER_SLOTS - 1)] = True
    mask = prefilter[keys & (_FILTER_SLOTS - 1)]
    candidates = keys[mask]
    mask[np.flatnonzero(mask)] = (
        duplicate_keys.take(np.searchsorted(duplicate_keys, candidates), mode="clip")
        == candidates
    )
    return mask


def _merge_spans(places: np.ndarray) -> pa.RecordBatch:
    places = places.take(np.lexsort([places["version"], places["id"]]))
    is_new_text = run_start_mask(places["id"], places["version"])
    spans = Spans.covering(
        np.cumsum(is_new_text) - 1, places["start"], places["start"] + places["size"]
    )
    counts = np.bincount(spans.rows)
    return pa.record_batch(
        {
            "id": places["id"][is_new_text],
            "version": places["version"][is_new_text],
            "starts": to_list_array(spans.starts.astype(np.int32), counts),
            "ends": to_list_array(spans.ends.astype(np.int32), counts),
        }
    )
