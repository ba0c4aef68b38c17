"""Surface-level text features that separate prose from low-quality text in any space-delimited language."""

import numpy as np

from shelfcast.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    sort_within_segments,
    rolling_hashes,
)
from shelfcast.llm.texts import Texts

_LETTER, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL, _LINE_END = (
    1 << bit for bit in range(7)
)
# Word counts at which each length feature, scale / (scale + word count), equals 0.5.
_LENGTH_SCALES = (8, 40, 400)


def _build_byte_class_table() -> np.ndarray:
    table = np.full(256, _SYMBOL, np.uint8)
    table[ord("a") : ord("z") + 1] = table[128:] = _LETTER
    table[ord("A") : ord("Z") + 1] = _CAPITAL
    table[ord("0") : ord("9") + 1] = _DIGIT
    for characters, byte_class in (
        (b".?", _STOP),
        (b",;:'\"()-", _PAUSE),
        (b" \t\v\f\r", 0),
        (b"\n", _LINE_END),
    ):
        table[list(characters)] = byte_class
    return table


def describe(texts: Texts) -> np.ndarray:
    """Return a row of features in [0, 1] per text. Square roots are appended so a linear model can fit nonlinear effects."""
    words, num_texts = texts.words(), len(texts.sizes)
    text_ids = segment_ids(words.counts)
    word_hashes = texts.hashes(words)
    word_sizes = words.ends - words.starts
    byte_classes = _build_byte_class_table()[texts.data]
    # A word's flags include its trailing whitespace, so the last word of each line has _LINE_END set.
    word_flags = np.bitwise_or.reduceat(byte_classes, words.starts)
    last_class = byte_classes[words.ends - 1]

    def word_fraction(matched_text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(matched_text_ids, minlength=num_texts) / np.maximum(
            words.counts, 1
        )

    line_ends = np.flatnonzero(word_flags & _LINE_END)
    line_counts = np.bincount(text_ids[line_ends], minlength=num_texts)
    line_hashes = np.diff(np.cumsum(word_hashes)[line_ends], prepend=np.uint64(0))
    trigram_counts = np.maximum(words.counts - 2, 0)
    trigram_hashes = rolling_hashes(word_hashes, 3)[
        concat_ranges(sizes_to_offsets(words.counts)[:-1], trigram_counts)
    ]
    letter_flags = word_flags & (_LETTER | _CAPITAL)
    word_masks = [
        *(word_flags & flag > 0 for flag in (_CAPITAL, _DIGIT, _SYMBOL, _LINE_END)),
        *(
            letter_flags == 0,
            letter_flags == _CAPITAL,
            last_class == _STOP,
            last_class == _PAUSE,
            word_sizes <= 3,
            word_sizes >= 16,
        ),
        ~run_start_mask(word_hashes, text_ids),
    ]
    ratios = np.column_stack(
        [
            *(word_fraction(text_ids[mask]) for mask in word_masks),
            np.bincount(text_ids[line_ends], last_class[line_ends] != _STOP, num_texts)
            / np.maximum(line_counts, 1),
            *_repetition_ratios(word_hashes, words.counts),
            *_repetition_ratios(trigram_hashes, trigram_counts),
            *_repetition_ratios(line_hashes, line_counts),
            *(scale / (scale + words.counts) for scale in _LENGTH_SCALES),
        ]
    )
    return np.hstack([ratios, np.sqrt(ratios)]).astype(np.float32)


def _repetition_ratios(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, per text, the fraction of items that duplicate an earlier item and the fraction that duplicate the most frequent one."""
    text_ids = segment_ids(counts)
    run_starts = np.flatnonzero(
        run_start_mask(sort_within_segments(hashes, counts), text_ids)
    )
    repeats = np.diff(run_starts, append=len(hashes)) - 1
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, text_ids[run_starts], repeats)
    return np.stack(
        [np.bincount(text_ids[run_starts], repeats, len(counts)), max_repeats]
    ) / np.maximum(counts, 1)
