"""Group small records by bucket, shuffling them as compressed arrays because row overhead would exceed record size."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.arrays import run_start_mask

PARCEL_SCHEMA = "bucket int, size int, content binary"
# Session config key for the target uncompressed bucket size. A task needs a few times this much memory.
BUCKET_BYTES_CONF = "spark.shelfcast.bucketBytes"
_DEFAULT_BUCKET_BYTES = 48 << 20
_COALESCE_TARGET_BYTES = 24 << 20
_ZSTD_LEVEL = 3


@dataclass(frozen=True)
class Parcels:
    """Shuffles records of a NumPy `dtype` by their `bucket` field, in compressed blocks called parcels.

    To keep parcels large, a task splits its records into at most `fan_out` parcels at a time. With more
    buckets than that, the shuffle runs in multiple stages, each narrowing the bucket range of a parcel.
    """

    dtype: np.dtype
    buckets: int
    fan_out: int = 4096

    @classmethod
    def planned(
        cls, spark: SparkSession, dtype: np.dtype, num_records: float
    ) -> "Parcels":
        """Create an instance with enough buckets for `num_records` evenly distributed records and for all cores."""
        bucket_bytes = int(
            spark.conf.get(BUCKET_BYTES_CONF, str(_DEFAULT_BUCKET_BYTES))
        )
        return cls(
            dtype,
            max(
                spark.sparkContext.defaultParallelism,
                ceil(num_records * dtype.itemsize / bucket_bytes),
            ),
        )

    def records(self, bucket: np.ndarray, **fields: np.ndarray | int) -> np.ndarray:
        """Build a structured array from the given fields. Unspecified fields are zero."""
        records = np.zeros(len(bucket), self.dtype)
        for name, values in {"bucket": bucket, **fields}.items():
            records[name] = values
        return records

    def pack(self, records: np.ndarray, width: int | None = None) -> pa.RecordBatch:
        """Compress records into one `PARCEL_SCHEMA` row per range of `width` buckets (default: first-stage width)."""
        shuffle_keys = records["bucket"] // (width or self._widths()[0])
        order = np.argsort(
            shuffle_keys.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        starts = np.flatnonzero(run_start_mask(shuffle_keys[order]))
        chunks = np.split(records.take(order), starts)[1:]
        codec = pa.Codec("zstd", _ZSTD_LEVEL)
        payloads = [
            b"".join(field.tobytes() for field in _iter_field_bytes(chunk))
            for chunk in chunks
        ]
        return pa.record_batch(
            {
                "bucket": pa.array(shuffle_keys[order[starts]], pa.int32()),
                "size": pa.array(map(len, payloads), pa.int32()),
                "content": pa.array(
                    [codec.compress(payload, asbytes=True) for payload in payloads],
                    pa.binary(),
                ),
            }
        )

    def per_bucket(
        self,
        parcels_df: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle the parcels by bucket and apply `func` to each bucket's records."""
        for width in self._widths()[1:]:
            shuffled_df = parcels_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            parcels_df = shuffled_df.mapInArrow(
                partial(self._repack, width), PARCEL_SCHEMA
            )

        def process_bucket(table: pa.Table) -> pa.Table:
            records = np.empty(
                table["size"].to_numpy().sum() // self.dtype.itemsize, self.dtype
            )
            offset = 0
            for chunk in self._unpack(table.to_batches()):
                records[offset : offset + len(chunk)] = chunk
                offset += len(chunk)
            return pa.table(func(records))

        return parcels_df.groupBy("bucket").applyInArrow(process_bucket, schema)

    def _widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.buckets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for size, content in zip(batch["size"].to_pylist(), batch["content"]):
                data = np.frombuffer(
                    pa.decompress(content.as_buffer(), size, "zstd", asbytes=True),
                    np.uint8,
                )
                records = np.empty(size // self.dtype.itemsize, self.dtype)
                for field in _iter_field_bytes(records):
                    field[:], data = (
                        data[: field.size].reshape(field.shape),
                        data[field.size :],
                    )
                yield records

    def _repack(
        self, width: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            self.pack(records, width)
            for records in coalesce_arrays(self._unpack(batches))
        )


def coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate record arrays into chunks large enough to combine and pack efficiently."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= _COALESCE_TARGET_BYTES:
            merged = np.concatenate(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffered_bytes:
        yield np.concatenate(buffer)


def _iter_field_bytes(records: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a byte view of each field. For better compression, 4-byte fields are byte-transposed, low bytes first."""
    matrix = records.view(np.uint8).reshape(len(records), -1)
    for dtype, offset in records.dtype.fields.values():
        field = matrix[:, offset : offset + dtype.itemsize]
        yield field.T if dtype.itemsize == 4 else field
