"""Streaming sources for raw data: files in a landing directory, or a replay of a stored table."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import make_scratch_path
from shelfcast.sources.schemas import Schema, enforce_schema, to_ddl
from shelfcast.sources.tables import Tables


def read_stream(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream with the given schema."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    # Raise maxFileAge: by default, Spark ignores files modified more than a week before the newest one.
    return spark.readStream.load(
        folder, "parquet", to_ddl(schema), maxFileAge="36500d", **rate_limit_options
    )


def replay_as_stream(
    tables: Tables, name: str, schema: Schema, batches: int = 3
) -> DataFrame:
    """Replay a raw table as a stream of roughly `batches` micro-batches, for backfilling a job.

    The file source reads whole files. A Parquet directory with enough files is streamed in place;
    any other table is first rewritten as smaller files in the shared scratch directory.
    """
    spark = tables.spark
    df = enforce_schema(tables[name], schema, name)
    paths = [] if name in tables.given else tables.paths_of(name)
    files = df.inputFiles()
    if len(paths) == 1 and len(files) >= batches and files[0].endswith(".parquet"):
        folder = paths[0]
    else:
        folder = make_scratch_path(spark, name)
        rows_per_file = ceil(
            df.count() / (batches * spark.sparkContext.defaultParallelism)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        files = spark.read.schema(df.schema).parquet(folder).inputFiles()
    return read_stream(spark, folder, schema, ceil(len(files) / batches))
