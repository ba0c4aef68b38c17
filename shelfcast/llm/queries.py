"""Predefined corpus queries. Each takes a SparkSession and a folder of Parquet tables, and returns a DataFrame.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and
`embeddings` (vec_id, embedding). `tokenizers` is a local folder of published vocabularies and defaults
to the `TOKENIZER_DIR` environment variable. `statements` provides SQL equivalents of some of the queries.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from shelfcast.errors import SettingsError
from shelfcast.llm.embedding_dedup import find_near_duplicates
from shelfcast.llm.jaccard import JaccardJoin
from shelfcast.llm.lattice import read_vocabulary
from shelfcast.llm.likelihood import score_documents
from shelfcast.llm.mixing import MixtureLevel, Mixture
from shelfcast.llm.packing import pack_batches
from shelfcast.llm.pivot_search import PivotIndex, quantize
from shelfcast.llm.quality import (
    ACCEPTANCE_THRESHOLD,
    QualityRanker,
    extract_document_features,
)
from shelfcast.llm.secret_scan import SecretScanner
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.llm.suffix_dedup import remove_duplicate_bytes
from shelfcast.llm.tokens import BytePairs

# Weights by domain, language and source. Documents have no domain column, so it is derived from the source.
# Sources within a domain are weighted equally.
TARGET_MIX = (
    MixtureLevel(
        """CASE WHEN source IN ('src1', 'src2', 'src3', 'src4') THEN 'books'
                WHEN source IN ('src5', 'src6') THEN 'encyclopedias' ELSE 'web' END""",
        {"web": 0.65, "books": 0.23, "encyclopedias": 0.12},
    ),
    MixtureLevel(
        "lang", {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, default_weight=0.02
    ),
    MixtureLevel("source"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_training_tokenizer(tokenizers: str | None = None) -> BytePairs:
    return BytePairs.read(_vocabulary_path(tokenizers, "byte_bpe_multi_50k.tiktoken"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster, linking documents whose four-word shingles have Jaccard similarity >= 0.85."""
    return JaccardJoin.of(
        table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    ).classes()


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbor count and cluster, linking vectors with cosine similarity >= 0.95."""
    return find_near_duplicates(table(spark, folder, "embeddings"), threshold=0.95)


def redacted_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with secrets redacted, their positions, and the number of candidates the forest classified."""
    docs = table(spark, folder, "documents")
    scanned_df = docs.select(
        "doc_id", SecretScanner.from_corpus(docs, "source").scan("source").alias("scan")
    )
    return scanned_df.select(
        "doc_id", "scan.*", size("scan.secrets").alias("n_secrets")
    )


def seen_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning per-document counts and a hash of the remainder."""
    deduplicated_df = remove_duplicate_bytes(
        table(spark, folder, "documents"), min_bytes=50
    )
    span_count = size("removed").cast("long")
    digest = sha2("kept", 256)
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. Labels for a quarter of the documents are held out for evaluation."""
    held_out = _in_fold(2, of=4)
    features_df = extract_document_features(table(spark, folder, "documents"))
    ranker = QualityRanker.from_labels(
        features_df, table(spark, folder, "labels").where(~held_out)
    )
    scored_df = features_df.select(
        "doc_id",
        held_out.alias("held_out"),
        ranker.score(col("features")).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def length_batches(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into batches of up to 65,536 padded tokens, using 16 length buckets of up to 4,096 tokens."""
    return pack_batches(
        table(spark, folder, "documents"), load_training_tokenizer(tokenizers)
    )


def source_mixture(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Resample the corpus to the `TARGET_MIX` weights at the same token count, with at most two epochs per source."""
    mixture = Mixture.of(
        table(spark, folder, "documents"),
        TARGET_MIX,
        tokenizer=load_training_tokenizer(tokenizers),
    )
    return mixture.documents(epoch_column="epoch")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other vectors by inner product for every 50th vector, after quantizing to steps of 1/256."""
    vectors_df = table(spark, folder, "embeddings").withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    return PivotIndex.build(vectors_df).search(
        vectors_df.where(col("vec_id") % 50 == 0), k=5
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 35-word passages, returning per-document word counts and a hash of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        table(spark, folder, "documents"), window=35
    )
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def subword_likelihood(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's log-probability under a subword model adapted on 80% of the documents."""
    vocabulary = read_vocabulary(_vocabulary_path(tokenizers, "piece_bpe_32k.model"))
    return score_documents(
        table(spark, folder, "documents"), vocabulary, held_out=_in_fold(1, of=5)
    )


def _vocabulary_path(tokenizers: str | None, name: str) -> str:
    if not (tokenizers := tokenizers or os.environ.get("TOKENIZER_DIR")):
        raise SettingsError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizers, name)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
