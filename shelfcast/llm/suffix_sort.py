"""Blockwise suffix sorting with a difference cover, after Kärkkäinen, "Fast BWT in small space" (2007).

The suffixes at covered positions (the *sample*) are ranked first. The requested suffixes are then
partitioned into blocks by splitters, and each block is sorted by its first period of bytes. Any two
suffixes that still tie reach the sample at a common offset within that period, so one rank comparison
orders them, regardless of their common prefix length. Memory is needed only for the ranks and one block.
"""

from collections.abc import Callable, Iterator

import numpy as np

from shelfcast.functions.hashing import mix64
from shelfcast.llm.arrays import run_start_mask
from shelfcast.llm.covers import DifferenceCover
from shelfcast.llm.texts import sliding_uint64


class SuffixSorter:
    """Sorts arbitrary subsets of the suffixes of a byte string."""

    def __init__(self, data: np.ndarray, cover: DifferenceCover) -> None:
        self._size = len(data)
        self._cover = cover
        self._eights = sliding_uint64(data, ">u8")
        self._ranks = self._rank_sample()

    def blocks(
        self, positions: np.ndarray, block_size: int, prefix_len: int
    ) -> Iterator[np.ndarray]:
        """Yield blocks of indices into `positions` in suffix order. Suffixes with equal first `prefix_len` bytes share a block."""
        prefixes = self._bytes_at(positions, prefix_len)
        step = max(block_size // 64, 1)
        splitters = np.unique(np.sort(prefixes[::step])[:: block_size // step][1:])
        block_ids = np.searchsorted(splitters, prefixes, "right")
        for block_id in range(len(splitters) + 1):
            if len(indices := np.flatnonzero(block_ids == block_id)):
                yield indices[self._sort_block(positions[indices])]

    def agree(self, left: np.ndarray, right: np.ndarray, prefix_len: int) -> np.ndarray:
        """Return a mask of the suffix pairs whose first `prefix_len` bytes are equal."""
        matches = np.arange(len(left))
        for offset in range(0, prefix_len, 8):
            left_bytes, right_bytes = (
                self._bytes_at(side[matches] + offset, prefix_len - offset)
                for side in (left, right)
            )
            matches = matches[left_bytes == right_bytes]
        return np.bincount(matches, minlength=len(left)) > 0

    def _bytes_at(self, positions: np.ndarray, num_bytes: int = 8) -> np.ndarray:
        return self._eights[np.minimum(positions, self._size)].astype(
            np.uint64
        ) >> 8 * max(8 - num_bytes, 0)

    def _by_first_period(self, positions: np.ndarray) -> "_Ties":
        ties = _Ties(self._bytes_at(positions))
        for offset in range(8, self._cover.period, 8):
            ties.split(lambda indices, _: self._bytes_at(positions[indices] + offset))
        return ties

    def _rank_sample(self) -> np.ndarray:
        """Rank the sample by prefix doubling. A sampled position plus any multiple of the period is also sampled."""
        sample = self._cover.positions(self._size // self._cover.period + 2)
        ties, step = self._by_first_period(sample), len(self._cover.residues)
        # A suffix that ends within its first period sorts before those that continue with zero bytes.
        ties.split(
            lambda indices, _: np.minimum(
                self._size - sample[indices], self._cover.period
            )
        )
        while ties.remain():
            ranks = ties.ranks()
            ties.split(lambda indices, _: ranks[indices + step])
            step *= 2
        return ties.ranks()

    def _sort_block(self, positions: np.ndarray) -> np.ndarray:
        def compare_to_pivot(indices: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
            starts = np.flatnonzero(run_start_mask(group_ids))
            sizes = np.bincount(group_ids)
            pivot_offsets = (
                mix64((indices[starts] + sizes).view(np.uint64)) >> 1
            ).view(np.int64) % sizes
            suffixes = positions[indices]
            pivots = positions[indices[starts + pivot_offsets]][group_ids]
            shift = self._cover.shift(suffixes, pivots)
            return np.sign(
                self._ranks[self._cover.index(suffixes + shift)]
                - self._ranks[self._cover.index(pivots + shift)]
            )

        # The shift differs for each pair, so break ties with a quicksort vectorized across all groups.
        ties = self._by_first_period(positions)
        while ties.remain():
            ties.split(compare_to_pivot)
        return ties.order


class _Ties:
    """A sort order that tracks which groups of adjacent items are still tied."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys)
        self._opens = run_start_mask(keys[self.order])
        self._tied = np.flatnonzero(~(self._opens & np.roll(self._opens, -1)))

    def remain(self) -> bool:
        return len(self._tied) > 0

    def ranks(self) -> np.ndarray:
        ranks = np.empty(len(self.order), np.int32)
        ranks[self.order] = np.cumsum(self._opens, dtype=np.int32)
        return ranks

    def split(self, key_func: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
        """Sort each tied group by a secondary key, which `key_func` computes from the item indices and group IDs."""
        indices = self.order[self._tied]
        group_ids = np.cumsum(self._opens[self._tied]) - 1
        keys = key_func(indices, group_ids)
        order = np.lexsort([keys, group_ids])
        is_group_start = run_start_mask(group_ids, keys[order])
        self.order[self._tied], self._opens[self._tied] = indices[order], is_group_start
        self._tied = self._tied[~(is_group_start & np.roll(is_group_start, -1))]
