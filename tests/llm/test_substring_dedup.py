import random
from collections import Counter

import pytest

from shelfcast.errors import SettingsError
from shelfcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    generate_words,
    make_edge_case_corpus,
    split_words,
)


def brute_force_dedup(rows, window):
    tokenized_docs = [split_words(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), frozenset(removed), tuple(
            w for i, w in enumerate(words) if i not in removed
        )


def collect_results(deduped_df):
    for row in deduped_df.collect():
        removed = frozenset(i for span in row.removed for i in range(*span))
        yield row.doc_id, row.n_words, row.n_removed, removed, tuple(
            split_words(row.text)
        )


@pytest.mark.parametrize("window", [1, 6, 35, 50])
def test_removed_words_match_brute_force(spark, window):
    rows = make_edge_case_corpus(window)
    deduped_df = remove_repeated_passages(documents(spark, rows), window)
    assert Counter(collect_results(deduped_df)) == Counter(
        brute_force_dedup(rows, window)
    )


def test_detects_window_length_duplicate_at_every_offset_pair(spark):
    rng, texts = random.Random(1), []
    for offset_a in range(21):
        for offset_b in range(21):
            passage = generate_words(rng, 35)
            texts += [
                [f"a{offset_a}-{offset_b}"] * offset_a + passage,
                [f"b{offset_a}-{offset_b}"] * offset_b + passage,
            ]
    deduped_df = remove_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert Counter(row.n_removed for row in deduped_df.collect()) == {35: len(texts)}


def test_preserves_whitespace_in_remaining_text(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, [(1, "One\n\ttwo: a b c three"), (2, "a\nb c")]), 3
    )
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {
        1: "One\n\ttwo:  three",
        2: "",
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "no word repeats")]])
def test_removes_nothing_without_duplicates(spark, rows):
    assert list(
        collect_results(remove_repeated_passages(documents(spark, rows)))
    ) == list(brute_force_dedup(rows, 35))


def test_rejects_zero_window_size(spark):
    with pytest.raises(SettingsError):
        remove_repeated_passages(documents(spark, []), 0)
