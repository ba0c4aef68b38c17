"""End-to-end pipeline tests on a small corpus. All text and credentials are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from shelfcast.llm.secret_scan import REDACTED
from shelfcast.session import create_small_df
from tests.llm.corpora import (
    junk,
    generate_fake_secret,
    sentences,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("tokenizers")


def run_and_collect_stages(spark, folder, rows, labels):
    """Run the pipeline and return each stage's rows, checking that all but the last preserve the input schema."""
    docs_df = create_small_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    with_conflicting_columns(docs_df).write.parquet(f"{folder}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    corpus_pipeline.run_pipeline(spark, str(folder), f"{folder}/out")
    stage_dfs = [
        spark.read.parquet(f"{folder}/out/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        stage_df.dtypes == with_conflicting_columns(docs_df).dtypes
        for stage_df in stage_dfs[:-1]
    )
    return [stage_df.collect() for stage_df in stage_dfs]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        doc_id: (sentences if doc_id % 4 else junk)(rng, rng.randint(150, 300))
        for doc_id in range(240)
    }
    texts |= {
        doc_id: f"{texts[doc_id]} {''.join(generate_fake_secret(rng))}."
        for doc_id in range(1, 240, 16)
    }
    texts |= {
        300: texts[2],
        301: texts[3] + " more.",
        302: None,
        303: "",
        304: sentences(rng, 3000),
    }
    rows = [
        (doc_id, text, "en", "src1" if doc_id % 10 == 5 else "src0", None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, sentences(rng, 200), None, None, None)]
    filtered, deduplicated, redacted, mixed, packed = run_and_collect_stages(
        spark, tmp_path, rows, [(doc_id, min(doc_id % 4, 1)) for doc_id in range(160)]
    )

    prose_ids = Counter([None, 304, *(doc_id for doc_id in range(240) if doc_id % 4)])
    assert Counter(row.doc_id for row in filtered) == prose_ids + Counter([5, 300, 301])
    assert (
        Counter(row.doc_id for row in deduplicated)
        == Counter(row.doc_id for row in redacted)
        == prose_ids
    )
    changed_texts = {
        row.doc_id: row.text
        for row in redacted
        if row.text != texts.get(row.doc_id, row.text)
    }
    assert set(changed_texts) == set(range(1, 240, 16)) and all(
        REDACTED in text for text in changed_texts.values()
    )
    assert all(row.n_chars == len(row.text) for row in redacted)

    sample_counts = Counter(mixed)
    assert set(sample_counts) < set(redacted) and {
        sample_counts[row] for row in redacted if row.source == "src1"
    } == {2}
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert sum(len(row.text) for row in packed) == sum(row.n_chars for row in mixed)


def test_empty_corpus_produces_empty_outputs(spark, tmp_path):
    assert run_and_collect_stages(spark, tmp_path, [], []) == [[]] * 5
