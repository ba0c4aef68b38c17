import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfcast.llm.quality import (
    ACCEPTANCE_THRESHOLD,
    QualityRanker,
    extract_document_features,
    fit_bradley_terry,
)
from shelfcast.session import create_small_df
from tests.llm.corpora import documents, junk, sentences

LABEL_SCHEMA = "doc_id long, quality int"


def scores(ranker, features_df):
    return dict(features_df.select("doc_id", ranker.score(col("features"))).collect())


@pytest.fixture(scope="module")
def graded(spark):
    """Return a corpus in which every fourth document is junk, plus some edge-case rows."""
    rng = random.Random(0)
    rows = [
        (doc_id, (sentences if doc_id % 4 else junk)(rng, rng.randint(30, 300)))
        for doc_id in range(400)
    ]
    long_text = sentences(rng, 2000)
    edge_case_rows = [(400, None), (401, ""), (402, " \n")]
    edge_case_rows += [
        (403, long_text),
        (403, long_text),
        (404, long_text + junk(rng, 30_000)),
        (None, long_text),
    ]
    return documents(spark, rows + edge_case_rows)


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([3.0, -2.0, 0.0])
    differences = rng.random((40_000, 3)) - rng.random((40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-differences @ true_weights))
    weights = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences), 1e-6
    )
    assert weights == pytest.approx(true_weights, abs=0.1)


def test_rejects_unlabeled_junk_and_accepts_unlabeled_prose(spark, graded):
    invalid_labels = [(None, 1), (300, None), (301, 0), (301, 1), (999, 0)]
    labels_df = create_small_df(
        spark,
        [(doc_id, min(doc_id % 4, 1)) for doc_id in range(200)] + invalid_labels,
        LABEL_SCHEMA,
    )
    features_df = extract_document_features(graded)
    ranker = QualityRanker.from_labels(features_df, labels_df)
    accepted_df = ranker.accepted(graded)
    scores_by_id = scores(ranker, features_df)
    assert accepted_df.columns == graded.columns
    assert sorted((row.doc_id for row in accepted_df.collect()), key=str) == sorted(
        [*(doc_id for doc_id in range(400) if doc_id % 4), 403, 403, None], key=str
    )
    assert [scores_by_id[doc_id] for doc_id in (400, 401, 402)] == [
        0,
        0,
        0,
    ] and scores_by_id[403] == scores_by_id[None] <= 1
    assert (
        QualityRanker.from_labels(features_df.repartition(3), labels_df.repartition(5))
        == ranker
    )


def test_rejects_configured_share_of_corpus(spark, graded):
    preferences_df = create_small_df(
        spark,
        [(doc_id + 1, doc_id) for doc_id in range(0, 200, 4)],
        "winner long, loser long",
    )
    features_df = extract_document_features(graded.where("doc_id < 400"))
    ranker = QualityRanker.fit(
        features_df, preferences_df, reject_share=0.4, max_pairs=30
    )
    rejected_ids = {
        doc_id
        for doc_id, score in scores(ranker, features_df).items()
        if score < ACCEPTANCE_THRESHOLD
    }
    assert (
        len(rejected_ids) == round(400 * ranker.rejected) == pytest.approx(160, abs=2)
    )
    assert rejected_ids >= set(range(0, 400, 4))


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, "other text")]])
def test_accepts_all_documents_without_preference_pairs(spark, rows, labels):
    docs_df = documents(spark, rows)
    ranker = QualityRanker.from_labels(
        extract_document_features(docs_df), create_small_df(spark, labels, LABEL_SCHEMA)
    )
    assert ranker.accepted(docs_df).count() == len(rows)
