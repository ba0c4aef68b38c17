"""Base class and shared helpers for the streaming jobs.

These jobs accept arbitrarily late data, so there is no watermark for Spark to evict state by. The
stored table holds the state instead: each micro-batch is aggregated and merged into the affected
weeks or keys. The batch ID is committed atomically with the data, so a batch that Spark replays
after a restart is detected, giving exactly-once semantics.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.errors import SettingsError
from shelfcast.sources.stored import MergeFunction, StoredTable


class StreamJob(ABC):
    """Base class for jobs that update tables from a stream. Tables and checkpoint are stored under `folder`."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every `interval`, e.g. '5 minutes'. If omitted, process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self.apply).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


def merge_batch(
    table: StoredTable, batch_id: int, updates_df: DataFrame, merge_fn: MergeFunction
) -> None:
    """Merge a batch's aggregates into a table, skipping the batch if it is already committed."""
    last_batch_id = table.version().note.get("batch", -1)
    if batch_id < last_batch_id:
        raise SettingsError(
            f"{table.path} is at batch {last_batch_id}, so batch {batch_id} comes from another checkpoint"
        )
    if batch_id > last_batch_id:
        table.merge(updates_df, merge_fn, {"batch": batch_id})
