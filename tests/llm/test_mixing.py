from collections import Counter

import pytest

from shelfcast.errors import SettingsError
from shelfcast.llm.mixing import MixtureLevel, Mixture
from shelfcast.session import create_small_df
from tests.llm.corpora import with_conflicting_columns, split_words

LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
]


def corpus(spark, rows):
    schema = "doc_id long, text string, domain string, lang string, source string"
    return with_conflicting_columns(create_small_df(spark, rows, schema))


def make_corpus_with_token_counts(spark, tokens_by_leaf):
    leaves = [
        leaf.split("/")
        for leaf, num_tokens in tokens_by_leaf.items()
        for _ in range(num_tokens // 10)
    ]
    return corpus(
        spark, [(doc_id, "word " * 10, *leaf) for doc_id, leaf in enumerate(leaves)]
    )


def selected(mixture):
    tokens_by_leaf = Counter()
    for row in mixture.documents().collect():
        tokens_by_leaf[f"{row.domain}/{row.lang}/{row.source}"] += len(
            split_words(row.text)
        )
    return tokens_by_leaf


def test_shortfall_is_redistributed_to_siblings_before_parent_siblings(spark):
    tokens_by_leaf = {
        "web/en/a": 100,
        "web/en/b": 2000,
        "web/de/c": 2000,
        "spam/en/d": 500,
    }
    tokens_by_leaf |= {"books/en/e": 20, "books/en/f": 30, "books/de/g": 900}
    mixture = Mixture.of(
        make_corpus_with_token_counts(spark, tokens_by_leaf), LEVELS, budget=2400
    )
    # web keeps its 1,800-token quota and web/en its 1,200, although web/en/a is 400 short. books/en is 300 short.
    expected = {
        "web/en/a": 200,
        "web/en/b": 1000,
        "web/de/c": 600,
        "books/en/e": 40,
        "books/en/f": 60,
        "books/de/g": 500,
    }
    assert selected(mixture) == expected
    assert {
        "/".join(leaf.path): leaf.selected for leaf in mixture.leaves.collect()
    } == expected | {"spam/en/d": 0}


def test_larger_budget_extends_seeded_sample_up_to_max_epochs(spark):
    docs_df = make_corpus_with_token_counts(spark, {"web/en/a": 1000})

    def sample_documents(df, budget, seed=0):
        mixed_df = Mixture.of(
            df, LEVELS[2:], budget, max_epochs=2.5, seed=seed
        ).documents(epoch_column="rank")
        assert mixed_df.columns == docs_df.columns
        return {(row.rank, row.doc_id) for row in mixed_df.collect()}

    small = sample_documents(docs_df, 300)
    large = sample_documents(docs_df.repartition(3), 2300)
    capped = sample_documents(docs_df, 10**6)
    assert small < large < capped and [len(small), len(large), len(capped)] == [
        30,
        230,
        250,
    ]
    assert {doc_id for epoch, doc_id in large if epoch == 2} != {
        doc_id for _, doc_id in small
    }
    assert sample_documents(docs_df, 300, seed=1) != small


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a " * 50_000, "web", "en", "long"),
        (None, "b " * 50_000, "web", None, None),
    ]
    rows += [(3, "c " * 25_000, None, "en", "twice")] * 2
    rows += [(4, None, "web", "en", "long"), (5, "", "web", "en", "blank")]
    docs_df = corpus(spark, rows)
    mixture = Mixture.of(docs_df, [MixtureLevel("source"), MixtureLevel("domain")])
    assert Counter(mixture.documents().collect()) == Counter(
        docs_df.where("source IS DISTINCT FROM 'blank'").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert Mixture.of(corpus(spark, []), LEVELS).documents().collect() == []


def test_rejects_negative_weight():
    with pytest.raises(SettingsError):
        MixtureLevel("lang", {"en": -1})
