"""Remove every fixed-length word sequence that occurs more than once, using difference-cover anchors.

An *anchor* is a shorter word n-gram that starts at a position in the difference cover. For any two
equal windows, some shift smaller than the period puts both on covered positions, so they contain an
equal anchor at the same offset. Only the anchors, about one per four words, therefore need comparing
across the corpus. Each repeated anchor is then extended to the full windows that contain it, and only
those are compared. Neither step generates pairs, so a passage may occur in any number of documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.errors import SettingsError
from shelfcast.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    rolling_hashes,
)
from shelfcast.llm.corpus import DOC_KEY, Corpus, restore_doc_id
from shelfcast.llm.covers import DifferenceCover
from shelfcast.llm.repeats import FingerprintedRanges, Spans, find_repeated_spans
from shelfcast.llm.texts import BYTES_PER_WORD, Texts, rebatch_by_bytes

_CLEANED_SCHEMA = "id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text binary"


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of `window` words that also occurs elsewhere, in the same or another document.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the `removed` spans as
    half-open ranges of word indices, and the remaining `text` with its whitespace preserved.

    Words are compared without normalisation, and windows are matched against the original input. All
    occurrences are removed, so no tie-breaking is needed, and duplicate rows match each other. Rows with
    duplicate or null ids get no special treatment. A null text is treated as empty, texts are never
    truncated, empty input gives empty output, and other columns are ignored.
    """
    if window < 1:
        raise SettingsError("a window needs at least one word")
    corpus = Corpus.of(docs)
    finder = _RepeatedPassageFinder(window, DifferenceCover.within(2 * window // 3))
    estimated_words = corpus.total_bytes / BYTES_PER_WORD
    candidates_df = find_repeated_spans(
        corpus.originals(), finder.anchors, estimated_words * finder.cover.density
    )
    repeated_df = find_repeated_spans(
        corpus.originals().join(candidates_df.hint("merge"), DOC_KEY),
        finder.extend,
        estimated_words,
        checked=True,
    )
    cleaned_df = (
        corpus.rows()
        .join(repeated_df.hint("merge"), DOC_KEY, "left")
        .mapInArrow(finder.remove, _CLEANED_SCHEMA)
    )
    return cleaned_df.select(
        restore_doc_id(col("id")).alias("doc_id"),
        "n_words",
        "n_removed",
        "removed",
        col("text").cast("string"),
    )


@dataclass(frozen=True)
class _RepeatedPassageFinder:
    window: int
    cover: DifferenceCover

    def anchors(self, batch: pa.RecordBatch) -> FingerprintedRanges:
        """Return each anchor's fingerprint with the range of start positions of the windows that contain it."""
        hashes, word_counts = _hash_words(batch)
        anchor_width = self.window - self.cover.period + 1
        ngram_counts = np.where(
            word_counts >= self.window, word_counts - anchor_width + 1, 0
        )
        rows = segment_ids(ngram_counts)
        positions = concat_ranges(0, ngram_counts)
        in_cover = self.cover.holds(positions)
        rows = rows[in_cover]
        positions = positions[in_cover]
        first_start = np.maximum(positions - self.cover.period + 1, 0)
        last_start = np.minimum(positions, word_counts[rows] - self.window)
        return FingerprintedRanges(
            rows,
            first_start,
            last_start - first_start + 1,
            rolling_hashes(hashes, anchor_width)[
                sizes_to_offsets(word_counts)[rows] + positions
            ],
        )

    def extend(self, batch: pa.RecordBatch) -> FingerprintedRanges:
        """Fingerprint the full windows that contain a repeated anchor."""
        hashes, word_counts = _hash_words(batch)
        spans = Spans.of(batch)
        window_counts = spans.ends - spans.starts
        region_hashes = hashes[
            concat_ranges(
                sizes_to_offsets(word_counts)[spans.rows] + spans.starts,
                window_counts + self.window - 1,
            )
        ]
        window_starts = concat_ranges(
            sizes_to_offsets(window_counts + self.window - 1)[:-1], window_counts
        )
        fingerprints = (
            rolling_hashes(region_hashes, self.window, seed)[window_starts]
            for seed in (0, 1)
        )
        return FingerprintedRanges(*spans.positions(), self.window, *fingerprints)

    def remove(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            texts = Texts.of(batch["text"])
            words = texts.words()
            is_duplicate = (batch["copies"].to_numpy() > 1) & (
                words.counts >= self.window
            )
            spans = Spans.of(batch).with_whole(is_duplicate, words.counts)
            word_offsets = sizes_to_offsets(words.counts)[spans.rows]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_words": words.counts,
                    "n_removed": spans.totals(len(batch)),
                    "removed": spans.by_row(len(batch)),
                    "text": texts.without(
                        words.starts[word_offsets + spans.starts],
                        words.ends[word_offsets + spans.ends - 1],
                    ),
                }
            )


def _hash_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = Texts.of(batch["text"])
    words = texts.words()
    return texts.hashes(words), words.counts
