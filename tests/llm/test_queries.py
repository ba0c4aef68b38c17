"""Tests for the predefined corpus queries, run against the sample tables."""

import re
import zlib

import duckdb
import pytest

from shelfcast.llm import queries, statements
from shelfcast.llm.secret_scan import REDACTED
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.similar_documents, statements.SIMILAR_DOCUMENTS_SQL),
        (queries.seen_bytes, statements.SEEN_BYTES_SQL),
        (queries.top_inner_products, statements.TOP_INNER_PRODUCTS_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_folder, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, sample_folder), connection.sql(statement).to_arrow_table()
        )


def test_quality_predictions_are_accurate_without_label_leakage(
    spark, larger_folder, tmp_path
):
    labels_pdf = queries.table(spark, larger_folder, "labels").toPandas()
    is_held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2
    )
    labels_pdf.assign(quality=labels_pdf.quality ^ is_held_out).astype(
        "int64"
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{larger_folder}/documents.parquet")
    scores_df = queries.quality_scores(spark, larger_folder)
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores_df)
    predictions_pdf = labels_pdf.merge(scores_df.toPandas())
    assert (
        predictions_pdf.held_out.equals(is_held_out)
        and predictions_pdf.score.between(0, 1).all()
    )
    assert (predictions_pdf.predicted == predictions_pdf.quality)[
        is_held_out
    ].mean() >= 0.97


def test_redacts_secrets_and_preserves_other_text(spark, larger_folder):
    secret_pattern = re.compile(r'AKIA[0-9A-Z]{16}|(?<=password=)\w+|(?<=token = ")\w+')
    texts = dict(
        queries.table(spark, larger_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = {
        row.doc_id: (row.text, row.n_secrets)
        for row in queries.redacted_secrets(spark, larger_folder).collect()
    }
    assert actual == {
        doc_id: secret_pattern.subn(REDACTED, text) for doc_id, text in texts.items()
    }
    assert any(count for _, count in actual.values())
