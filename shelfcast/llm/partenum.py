"""Shingle sets and PartEnum signatures, based on Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins".

The similarity threshold bounds the Hamming distance between similar sets; this bound is the
*allowance*. Set sizes are bucketed into *bands*. For each band, the hash range is partitioned into
*groups*, and each group into three *parts*. A set has one signature per pair of parts in a group: a
hash of its elements in those parts. At least two differences are needed to change all three
signatures of a group, so if the number of groups exceeds half the allowance, similar sets share a
signature in the smaller set's band.

Extra groups are added so that a set can drop its least selective signatures: empty signatures are
dropped here, and boilerplate signatures in `jaccard`.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import ceil
from typing import NamedTuple

import numpy as np

from shelfcast.functions.hashing import GOLDEN_GAMMA, mix64
from shelfcast.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    hash_to_range,
    sort_within_segments,
    rolling_hashes,
)
from shelfcast.llm.texts import Texts

NUM_PARTS = 3
_BAND_RATIO = Fraction(8, 5)
_GROUPS_PER_DIFFERENCE = 0.55
_EXTRA_GROUPS = 12
_COLUMN_BATCH_SIZE = 2048


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct 64-bit shingle hashes in one flat array, with the hash count per text."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "ShingleSets":
        """Build sets of `width`-word shingles, lowercasing ASCII letters. A text with fewer words is one shingle."""
        words = texts.words()
        starts = sizes_to_offsets(np.maximum(words.counts, width))
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = texts.lowered().hashes(words)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = sort_within_segments(
            rolling_hashes(padded, width)[concat_ranges(starts[:-1], counts)], counts
        )
        rows = segment_ids(counts)
        distinct = run_start_mask(hashes, rows)
        return cls(hashes[distinct], np.bincount(rows[distinct], minlength=len(counts)))

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise intersection sizes between the sets selected by the `left` and `right` masks."""
        order = np.argsort(self.hashes, kind="stable")
        is_run_start = run_start_mask(self.hashes[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        rows = segment_ids(self.sizes)[order[is_shared]]
        columns = np.cumsum(is_run_start[is_shared]) - 1
        overlaps = np.zeros((left.sum(), right.sum()), np.int64)
        for chunk in np.split(
            np.arange(len(rows)),
            np.flatnonzero(run_start_mask(columns // _COLUMN_BATCH_SIZE)),
        )[1:]:
            incidence = np.zeros((len(self.sizes), _COLUMN_BATCH_SIZE), np.float32)
            incidence[rows[chunk], columns[chunk] % _COLUMN_BATCH_SIZE] = 1
            overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
        return overlaps


class Signatures(NamedTuple):
    """Signatures per *entry*, a (set, band) pair. `values` and `used` have a row per group and a column per part pair."""

    values: np.ndarray
    used: np.ndarray
    entry_of_group: np.ndarray
    set_of_entry: np.ndarray
    band_of_entry: np.ndarray
    allowance_of_entry: np.ndarray

    def first_slots(self, num_sets: int) -> np.ndarray:
        """Return the offset of each set's first signature in the flattened `values`."""
        return NUM_PARTS * np.searchsorted(
            self.set_of_entry[self.entry_of_group], np.arange(num_sets)
        )

    def differences_to_spoil(self, selected: np.ndarray) -> np.ndarray:
        """Return, per entry, the minimum Hamming distance at which a set can match none of the selected signatures."""
        selected_counts = selected.sum(axis=1)
        differences = np.minimum(selected_counts, 1) + selected_counts // NUM_PARTS
        return np.bincount(
            self.entry_of_group, differences, len(self.set_of_entry)
        ).astype(np.int64)


@dataclass(frozen=True)
class PartEnum:
    threshold: Fraction

    @property
    def signatures_per_shingle(self) -> float:
        """Estimated average, given that sets fall below their band's maximum size and some belong to two bands."""
        return (
            2 * NUM_PARTS * _GROUPS_PER_DIFFERENCE * float(1 / self.threshold - 1) + 0.1
        )

    def similar(self, overlaps: np.ndarray, unions: np.ndarray) -> np.ndarray:
        return (
            overlaps * self.threshold.denominator >= unions * self.threshold.numerator
        )

    def signatures(self, sets: ShingleSets) -> Signatures:
        numerator, denominator = self.threshold.as_integer_ratio()
        own_band = np.searchsorted(self._band_tops, sets.sizes)
        lowest_band = np.searchsorted(
            self._band_tops, -(-sets.sizes * numerator // denominator)
        )
        band_counts = np.where(sets.sizes > 0, own_band - lowest_band + 1, 0)
        set_ids = segment_ids(band_counts)
        bands = concat_ranges(lowest_band, band_counts)
        sizes = sets.sizes[set_ids]
        group_counts = (
            self._allowance(self._band_tops[bands]) * _GROUPS_PER_DIFFERENCE
        ).astype(np.int64) + _EXTRA_GROUPS

        hashes = sets.hashes[
            concat_ranges(sizes_to_offsets(sets.sizes)[set_ids], sizes)
        ]
        part_offsets = sizes_to_offsets(group_counts * NUM_PARTS)
        part_ids = np.repeat(part_offsets[:-1], sizes) + hash_to_range(
            hashes, np.repeat(group_counts * NUM_PARTS, sizes)
        )
        part_sums = np.zeros((group_counts.sum(), NUM_PARTS), np.uint64)
        np.add.at(part_sums.ravel(), part_ids, hashes)
        pair_sums = part_sums.sum(axis=1, keepdims=True) - part_sums
        salts = (
            concat_ranges(bands << 32, group_counts * NUM_PARTS)
            .view(np.uint64)
            .reshape(-1, NUM_PARTS)
        )
        allowance = self._allowance(np.minimum(sizes, self._band_tops[bands]))
        values = mix64(pair_sums + salts * GOLDEN_GAMMA)
        result = Signatures(
            values, pair_sums != 0, segment_ids(group_counts), set_ids, bands, allowance
        )

        # A set whose elements are skewed into few parts cannot drop any signatures, so it also uses the empty ones.
        is_skewed = result.differences_to_spoil(result.used) <= allowance
        result.used[is_skewed[result.entry_of_group]] = True
        allowance[is_skewed] = 2 * group_counts[is_skewed]
        return result

    def _allowance(self, smaller_size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return smaller_size * (denominator - numerator) // numerator

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """The maximum set size of each band. Similar sets fall in the same or adjacent bands."""
        upper_bounds = [32]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                ceil(upper_bounds[-1] * max(_BAND_RATIO, 1 / self.threshold))
            )
        return np.array(upper_bounds)
