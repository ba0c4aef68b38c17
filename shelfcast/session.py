"""Spark session setup and helpers for checkpointing intermediate results to shared storage."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.errors import SettingsError
from shelfcast.sources.schemas import Schema, to_ddl

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_DEFAULT_SPARK_CONF = {
    # Rows are expensive to parse or fan out downstream, so spread even small scans and shuffles across all cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column costs more than planning a wide query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single feature build generates more classes than fit in the default codegen cache (100 entries).
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs. The jobs also run on any existing session."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which must be accessible to every executor.

    It may be left unset only in local mode. In that case a temporary directory is created and
    removed when the process exits.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not spark.sparkContext.master.startswith("local"):
            raise SettingsError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfcast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, for runs with no explicit output path."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and delete its upstream shuffle files immediately instead of waiting for garbage collection."""
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def materialize_and_observe(
    df: DataFrame, agg_expr: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Checkpoint `df` and return it with the value of a SQL aggregate computed in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        df.observe(observation, expr(f"{agg_expr} AS measure"))
    )
    return checkpointed_df, observation.get["measure"]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | Schema
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model weights. Using Arrow avoids a job and gives Spark size statistics."""
    struct_type = StructType.fromDDL(
        schema if isinstance(schema, str) else to_ddl(schema)
    )
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
