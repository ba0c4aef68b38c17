"""Document likelihood under a unigram subword model, marginalized over all segmentations.

A text is pretokenized into space-prefixed words followed by an end-of-text marker. No piece spans
two words, so the forward pass over a document factorizes into a product over its words, and each
distinct word in the corpus is scored by the lattice only once.

The word list grows with the corpus, so it is neither collected nor broadcast. Documents are stored
in dictionary-encoded *chunks*. Only the per-chunk dictionaries are joined with the corpus-wide
counts and scores, which limits skew: even the most frequent word contributes one row per chunk.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from shelfcast.errors import SettingsError
from shelfcast.llm.arrays import flatten_list_array, sizes_to_offsets, to_list_array
from shelfcast.llm.lattice import TEXT_END, WORD_START, Lattice, Trie
from shelfcast.llm.texts import Texts, to_binary_array, rebatch_by_bytes, to_utf8_bytes
from shelfcast.session import materialize, materialize_and_clean_shuffle

_CHUNK_SCHEMA = """doc_ids array<long>, held_out array<boolean>, sizes array<long>, tokens binary,
    words array<binary>, counts array<long>"""
_DOC_TOTALS_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"
_CHUNK_BYTES = 12 << 20


def score_documents(
    docs: DataFrame,
    vocabulary: Mapping[bytes, float],
    held_out: Column | None = None,
    adaptations: int = 1,
    prior_tokens: float = 10_000.0,
) -> DataFrame:
    """Score each document's full, ASCII-lowercased text. Its tokens are its words plus one end-of-text token.

    `vocabulary` maps each piece to its probability, as returned by `lattice.read_vocabulary`. The set of
    pieces is fixed. Their probabilities are updated by `adaptations` iterations of expectation-maximization
    on the documents that are not `held_out`, with the initial values as a prior of `prior_tokens` pseudo-counts.

    Returns one row per input row: `doc_id`, `held_out`, `n_tokens`, the number of those tokens seen in
    training (`n_known`), the training set size (`train_tokens`), and two log10 probabilities: `score` under
    the subword model, and `base_score` under a word-level unigram model with add-0.5 smoothing.

    A null text is treated as empty and has only the end-of-text token. A null `held_out` is treated as false.
    Duplicate rows are counted separately, ids may be null or duplicated, empty input produces no rows, and
    other columns are ignored.
    """
    if min(vocabulary.values(), default=0) <= 0 or any(
        bytes([byte]) not in vocabulary for byte in range(256)
    ):
        raise SettingsError(
            "a vocabulary must hold every single byte, and only positive probabilities"
        )
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    rows = docs.select(
        docs["doc_id"].cast("long"),
        held_out.alias("held_out"),
        to_utf8_bytes(docs["text"]).alias("text"),
    )
    chunks = materialize(
        rows.mapInArrow(_encode_chunks, _CHUNK_SCHEMA).withColumn(
            "chunk", monotonically_increasing_id()
        )
    )
    chunk_words = chunks.select("chunk", posexplode(arrays_zip("words", "counts")))
    chunk_words = chunk_words.selectExpr(
        "chunk", "pos AS number", "col.words AS text", "col.counts AS count"
    )
    words = materialize_and_clean_shuffle(
        chunk_words.groupBy("text").agg(F.sum("count").alias("count"))
    )
    [[train_tokens, distinct_tokens]] = words.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).collect()

    trie = Trie.of(vocabulary)
    prior = np.array(list(vocabulary.values()))
    probabilities = prior
    for _ in range(adaptations):
        counts = (
            _compute_expected_counts(words, trie, np.log(probabilities))
            + prior_tokens * prior
        )
        probabilities = counts / counts.sum()

    scored = (
        chunk_words.drop("count")
        .join(_with_scores(words, trie, np.log(probabilities)), "text")
        .drop("text")
    )
    encoded = chunks.selectExpr(
        "chunk AS stored_chunk", "doc_ids", "held_out", "sizes", "tokens"
    )
    totals = (
        encoded.groupBy("stored_chunk")
        .cogroup(scored.groupBy("chunk"))
        .applyInArrow(_aggregate_document_scores, _DOC_TOTALS_SCHEMA)
    )
    base_score = col("log_counts") - col("n_tokens") * float(
        np.log10(train_tokens + 0.5 * (distinct_tokens + 1))
    )
    new_columns = {
        "train_tokens": lit(train_tokens).cast("long"),
        "base_score": base_score,
    }
    return totals.withColumns(new_columns).select(
        "doc_id", "held_out", "n_tokens", "n_known", *new_columns, "score"
    )


def _pretokenize(texts: Texts) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the bytes of every token and the number of tokens in each text."""
    words, word_mask = texts.words(), texts.in_word()
    sizes = np.insert(
        words.ends - words.starts + 1, sizes_to_offsets(words.counts)[1:], 1
    )
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    is_word_byte = np.ones(offsets[-1], bool)
    is_word_byte[offsets[:-1]] = False
    data[is_word_byte], data[offsets[:-1]] = texts.data[word_mask], np.where(
        sizes > 1, ord(WORD_START), ord(TEXT_END)
    )
    return to_binary_array(data, sizes), words.counts + 1


def _encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_bytes(batches, _CHUNK_BYTES):
        tokens, sizes = zip(
            *(
                _pretokenize(Texts.of(batch["text"]).lowered())
                for batch in rebatch_by_bytes([chunk])
            )
        )
        encoded = pa.concat_arrays(tokens).dictionary_encode()
        sizes = np.concatenate(sizes)
        token_ids = encoded.indices.to_numpy()
        is_train = ~chunk["held_out"].to_numpy(zero_copy_only=False)
        list_columns = {
            "doc_ids": chunk["doc_id"],
            "held_out": chunk["held_out"],
            "sizes": sizes,
            "words": encoded.dictionary,
            "counts": np.bincount(
                token_ids[np.repeat(is_train, sizes)], minlength=len(encoded.dictionary)
            ),
        }
        row = pa.record_batch(
            {
                name: to_list_array(values, [len(values)])
                for name, values in list_columns.items()
            }
        )
        # Byte-shuffle the token ids for better compression: all lowest bytes first, then all second bytes, and so on.
        byte_planes = token_ids.view(np.uint8).reshape(-1, 4).T.tobytes()
        yield row.add_column(
            3, "tokens", pa.array([pa.compress(byte_planes, "zstd", asbytes=True)])
        )


def _compute_expected_counts(
    words: DataFrame, trie: Trie, scores: np.ndarray
) -> np.ndarray:
    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(scores))
        for batch in rebatch_by_bytes(batches):
            counts += Lattice(Texts.of(batch["text"]), trie).expected_counts(
                scores, batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_sums = words.where("count > 0").mapInArrow(
        count_pieces, "piece long, uses double"
    )
    piece_ids, counts = partial_sums.groupBy("piece").sum("uses").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), counts.to_numpy(), len(scores))


def _with_scores(words: DataFrame, trie: Trie, scores: np.ndarray) -> DataFrame:
    def score_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            log_probabilities = Lattice(
                Texts.of(batch["text"]), trie
            ).log_probabilities(scores)
            yield batch.append_column("score", pa.array(log_probabilities / np.log(10)))

    return words.mapInArrow(score_words, "text binary, count long, score double")


def _aggregate_document_scores(chunk: pa.Table, words: pa.Table) -> pa.Table:
    words, (sizes, _) = words.sort_by("number"), flatten_list_array(chunk["sizes"])
    byte_planes = pa.decompress(chunk["tokens"][0].as_buffer(), 4 * sizes.sum(), "zstd")
    token_ids = (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view(np.int32)
        .ravel()
    )

    def sum_by_document(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[token_ids], sizes_to_offsets(sizes)[:-1])

    counts = words["count"].to_numpy()
    return pa.table(
        {
            "doc_id": chunk["doc_ids"][0].values,
            "held_out": chunk["held_out"][0].values,
            "n_tokens": sizes,
            "n_known": sum_by_document(np.sign(counts)),
            "log_counts": sum_by_document(np.log10(counts + 0.5)),
            "score": sum_by_document(words["score"].to_numpy()),
        }
    )
