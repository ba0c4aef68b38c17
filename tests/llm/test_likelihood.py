import random
from collections import Counter
from math import log10, prod

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.errors import SettingsError
from shelfcast.llm.lattice import read_vocabulary
from shelfcast.llm.likelihood import score_documents
from tests.llm.corpora import documents, lower_ascii, split_words

# Synthetic vocabulary in which most words have multiple segmentations.
PIECE_WEIGHTS = {
    b" a": 9,
    b"ab": 7,
    b"ba": 5,
    b"aba": 4,
    b" abab": 3,
    b"bb": 2,
    "é".encode(): 6,
    b"a": 20,
    b"b": 15,
}
WEIGHTS = {bytes([byte]): 0.1 for byte in range(256)} | PIECE_WEIGHTS
VOCABULARY = {
    piece: weight / sum(WEIGHTS.values()) for piece, weight in WEIGHTS.items()
}


def enumerate_segmentations(token):
    if not token:
        return [[]]
    prefixes = (
        token[:size] for size in range(1, len(token) + 1) if token[:size] in VOCABULARY
    )
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(token[len(prefix) :])
    ]


def tokenize(text):
    return [b" " + word.encode() for word in split_words(lower_ascii(text))] + [b"\n"]


def adapt_model(model, token_counts, prior_tokens):
    piece_counts = Counter(
        {piece: prior_tokens * probability for piece, probability in VOCABULARY.items()}
    )
    for token, count in token_counts.items():
        paths = [
            (path, prod(model[piece] for piece in path))
            for path in enumerate_segmentations(token)
        ]
        for path, probability in paths:
            for piece in path:
                piece_counts[piece] += (
                    count * probability / sum(weight for _, weight in paths)
                )
    return {
        piece: count / piece_counts.total() for piece, count in piece_counts.items()
    }


@pytest.mark.parametrize("adaptations", [0, 2])
def test_scores_match_brute_force_sum_over_segmentations(spark, adaptations):
    rng = random.Random(0)
    words = ["".join(rng.choices("aaAbbéÉc", k=rng.randint(1, 7))) for _ in range(120)]
    rows = [
        (doc_id, rng.choice(" \n\t").join(rng.choices(words, k=rng.randint(0, 9))))
        for doc_id in range(40)
    ]
    rows += [
        (41, None),
        (42, " "),
        (43, "ab " * 30_000),
        rows[1],
        (None, "ba\0b"),
        (45, "unseen"),
    ]
    held_out_mask = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    train_counts = Counter(
        token
        for (_, text), is_held_out in zip(rows, held_out_mask)
        if not is_held_out
        for token in tokenize(text)
    )
    model = VOCABULARY
    for _ in range(adaptations):
        model = adapt_model(model, train_counts, 50)

    def compute_expected_row(doc_id, text, is_held_out):
        tokens = Counter(tokenize(text))
        denominator = train_counts.total() + 0.5 * (len(train_counts) + 1)
        base_score = sum(
            n * log10((train_counts[token] + 0.5) / denominator)
            for token, n in tokens.items()
        )
        marginals = {
            token: sum(
                prod(model[piece] for piece in path)
                for path in enumerate_segmentations(token)
            )
            for token in tokens
        }
        n_known = sum(n for token, n in tokens.items() if train_counts[token])
        score = sum(n * log10(marginals[token]) for token, n in tokens.items())
        return (
            doc_id,
            is_held_out,
            tokens.total(),
            n_known,
            train_counts.total(),
            base_score,
            score,
        )

    actual = score_documents(
        documents(spark, rows), VOCABULARY, col("doc_id") % 3 == 0, adaptations, 50
    ).collect()
    expected = {
        row[0]: compute_expected_row(*row, is_held_out)
        for row, is_held_out in zip(rows, held_out_mask)
    }
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        assert row[:5] == expected[row.doc_id][:5] and row[5:] == pytest.approx(
            expected[row.doc_id][5:], rel=1e-9
        )


def test_long_word_does_not_underflow(spark):
    [row] = score_documents(
        documents(spark, [(1, "z" * 70_000)]), VOCABULARY, lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0)
    assert row.score == pytest.approx(70_002 * log10(VOCABULARY[b"z"]))


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), VOCABULARY).collect() == []


def test_rejects_vocabulary_without_full_byte_coverage(spark):
    with pytest.raises(SettingsError):
        score_documents(documents(spark, []), PIECE_WEIGHTS)


def test_pretrained_vocabulary_scores_english_above_reversed_text(spark, tokenizers):
    vocabulary = read_vocabulary(f"{tokenizers}/piece_bpe_32k.model")
    text = "the weather should become warmer through the following week"
    scored_df = score_documents(
        documents(spark, [(1, text), (2, text[::-1])]), vocabulary, adaptations=0
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert (
        sum(vocabulary.values()) == pytest.approx(1) and 0 > scores[1] > scores[2] + 20
    )
