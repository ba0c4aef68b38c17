"""Token counting, by whole words or with a published byte-level BPE vocabulary.

A tokenizer splits texts into *segments* that are tokenized independently. A text can therefore be
split at any segment boundary, and each distinct segment in a batch is tokenized only once.
"""

from base64 import b64decode
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from shelfcast.llm.arrays import sizes_to_offsets, concat_ranges
from shelfcast.llm.texts import Texts, to_binary_array, map_texts

# The pre-tokenization pattern that the GPT-2 and Whisper vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes quadratic time, so longer runs of non-whitespace bytes are tokenized in chunks.
MAX_SEGMENT_BYTES = 1024
# Larger batches have more duplicate segments, which are tokenized only once.
TOKENIZE_BATCH_BYTES = 4 << 20
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0xC2, 0x9A, 0x80, 0x81]


class Segments(NamedTuple):
    """Each segment's buffer offset (`starts`) and token offset (`tokens`), and each text's first segment index (`firsts`).

    `tokens` and `firsts` have one extra entry that marks the end.
    """

    starts: np.ndarray
    tokens: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, starts: np.ndarray, token_counts: np.ndarray
    ) -> "Segments":
        return cls(
            starts,
            sizes_to_offsets(token_counts),
            np.append(np.searchsorted(starts, texts.starts), len(starts)),
        )

    def tokens_per_text(self) -> np.ndarray:
        return np.diff(self.tokens[self.firsts])


# Takes the texts and the maximum number of tokens per segment, which must be at least 4.
Tokenizer = Callable[[Texts, int], Segments]


def whole_words(texts: Texts, most_tokens: int) -> Segments:
    """Tokenize on whitespace, counting each word as one token."""
    starts = texts.words().starts
    return Segments.of(texts, starts, np.ones_like(starts))


@dataclass(frozen=True)
class BytePairs:
    """A byte-level BPE tokenizer. Segments are words with their leading whitespace, aligned with `SPLIT_PATTERN` boundaries."""

    ranks: Mapping[bytes, int]

    @classmethod
    def read(cls, path: str) -> "BytePairs":
        """Load the vocabulary from a `.tiktoken` file, which only needs to exist on the submitting machine."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({b64decode(token): int(rank) for token, rank in lines})

    def __call__(self, texts: Texts, most_tokens: int) -> Segments:
        in_word = texts.in_word()
        text_ends = texts.starts + texts.sizes
        word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
        is_boundary = np.zeros(len(texts.data), bool)
        is_boundary[
            word_ends[~np.isin(texts.data[word_ends - 2], _MULTIBYTE_SPACE_BYTES)]
        ] = True
        is_boundary[texts.starts] = is_boundary[text_ends] = True
        is_boundary[
            _split_long_runs(
                texts.data,
                np.flatnonzero(is_boundary),
                min(most_tokens, MAX_SEGMENT_BYTES),
            )
        ] = True
        is_boundary[text_ends] = False
        text_bytes = np.delete(texts.data, text_ends)
        sizes = np.diff(
            np.flatnonzero(np.delete(is_boundary, text_ends)), append=len(text_bytes)
        )
        segments = to_binary_array(text_bytes, sizes).dictionary_encode()
        encode = self._encoding.encode_ordinary
        token_counts = [
            len(encode(segment.decode(errors="replace")))
            for segment in segments.dictionary.to_numpy(False)
        ]
        return Segments.of(
            texts,
            np.flatnonzero(is_boundary),
            np.array(token_counts, np.int32)[segments.indices.to_numpy()],
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "given",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=dict(self.ranks),
            special_tokens={},
        )


def count_tokens(text: Column, tokenizer: Tokenizer) -> Column:
    """Return the number of tokens in each text, or 0 for null."""

    def count_batch(texts: Texts) -> pa.Array:
        return pa.array(tokenizer(texts, MAX_SEGMENT_BYTES).tokens_per_text())

    return map_texts(count_batch, "long", text, TOKENIZE_BATCH_BYTES)


def _split_long_runs(
    data: np.ndarray, boundaries: np.ndarray, max_bytes: int
) -> np.ndarray:
    """Return extra split points, aligned to UTF-8 character starts, so that no segment exceeds `max_bytes`."""
    sizes, step = np.diff(boundaries), max_bytes - 3
    long_runs = np.flatnonzero(sizes > max_bytes)
    split_counts = (sizes[long_runs] - 1) // step
    split_points = np.repeat(
        boundaries[long_runs], split_counts
    ) + step * concat_ranges(1, split_counts)
    for _ in range(3):
        split_points -= data[split_points] & 0xC0 == 0x80
    return split_points
