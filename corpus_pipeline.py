"""Build training batches from raw documents: filter by quality, deduplicate, redact secrets, mix and pack.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve the document schema. Tokens are counted with the
vocabulary in the directory given by `TOKENIZER_DIR`.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfcast.llm.jaccard import JaccardJoin
from shelfcast.llm.mixing import Mixture
from shelfcast.llm.packing import pack_batches
from shelfcast.llm.quality import QualityRanker, extract_document_features
from shelfcast.llm.queries import TARGET_MIX, table, load_training_tokenizer
from shelfcast.llm.secret_scan import SecretScanner
from shelfcast.session import build_session, make_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a ranker trained on the `labels` table, and those with null text or no words."""
    return QualityRanker.from_labels(
        extract_document_features(docs), table(spark, sf_dir, "labels")
    ).accepted(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return JaccardJoin.of(docs, shingle_words=5, threshold=0.8).deduplicated()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. All rows are preserved, and null text stays null."""
    redacted_df = SecretScanner.from_corpus(docs, path="source").redact(
        docs, path="source"
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so token shares match `TARGET_MIX`. Null labels form separate nodes."""
    return Mixture.of(docs, TARGET_MIX, tokenizer=load_training_tokenizer()).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its text and its position in a batch."""
    return pack_batches(docs, load_training_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table, writing each result as Parquet and reading it back for the next.

    Results go to the new directory `output_dir`, which defaults to one under `spark.checkpoint.dir`.
    """
    docs = table(spark, sf_dir, "documents")
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run_pipeline(build_session(), options.tables, options.output)
