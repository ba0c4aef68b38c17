"""Text batches packed into one NumPy buffer, so that tasks can find, hash and slice words without Python loops.

A word is a run of bytes other than ASCII whitespace (space, and tab through carriage return).
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from shelfcast.functions.hashing import GOLDEN_GAMMA, mix64
from shelfcast.llm.arrays import sizes_to_offsets, slice_by_size, concat_ranges

TERMINATOR = b"\n"
# Typical size of a word plus its space in prose. Only used to estimate how many buckets a corpus needs.
BYTES_PER_WORD = 6
# Texts are processed in slices of about this size so that intermediate arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 18
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordSpans(NamedTuple):
    """Start and end offsets of the words in the buffer, and the word count of each text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class Texts(NamedTuple):
    """Concatenated text bytes with start offsets and sizes. Each text is followed by a `TERMINATOR`, which its size excludes."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray) -> "Texts":
        terminated = pc.binary_join_element_wise(texts, b"", TERMINATOR)
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        offsets = sizes_to_offsets(sizes + 1)
        return cls(
            np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]),
            offsets[:-1],
            sizes,
        )

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased. Other letters are unchanged."""
        return self._replace(
            data=self.data + (self.data - ord("A") < 26) * np.uint8(32)
        )

    def in_word(self) -> np.ndarray:
        return (self.data != ord(" ")) & (self.data - ord("\t") > 4)

    def words(self) -> WordSpans:
        boundaries = np.flatnonzero(np.diff(self.in_word(), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return WordSpans(
            starts,
            ends,
            np.diff(np.searchsorted(starts, self.starts), append=len(starts)),
        )

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Return a 64-bit hash per word: the sum of its 8-byte chunks, each mixed with its distance from the word's end."""
        windows = sliding_uint64(self.data, "<u8")
        sizes = words.ends - words.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_chunks(words.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        np.add.at(
            hashes,
            word_ids,
            hash_chunks(words.starts[word_ids] + offsets, sizes[word_ids] - offsets),
        )
        return hashes

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        return to_binary_array(
            self.data[concat_ranges(starts, ends - starts)], ends - starts
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the texts with the given buffer ranges removed. The ranges must be sorted and disjoint."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        keep_mask[self.starts + self.sizes] = False
        sizes = self.sizes.copy()
        np.subtract.at(
            sizes, np.searchsorted(self.starts, starts, "right") - 1, ends - starts
        )
        return to_binary_array(self.data[keep_mask], sizes)


def sliding_uint64(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the 8-byte window at each offset from 0 through `len(data)` as an integer, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        dtype,
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def to_utf8_bytes(text: Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("string").cast("binary"), lit(b""))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each `text` column holds about `batch_bytes` bytes. Individual texts are never split."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy() + 1, batch_bytes
            )
        )


def map_texts(
    func: Callable[[Texts], pa.Array],
    return_type: str,
    text: Column,
    batch_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to batches of about `batch_bytes` bytes. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})], batch_bytes)
        return pa.concat_arrays([func(Texts.of(batch["text"])) for batch in batches])

    return arrow_udf(apply, return_type)(to_utf8_bytes(text))
