"""Access to small metadata files on any file system available to the Spark session."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from shelfcast.errors import ConcurrentWriteError


class HadoopFileSystem:
    """Lists, reads and creates files on HDFS or an object store through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def exists(self, path: str) -> bool:
        return self._file_system(path).exists(self._path(path))

    def read_json(self, path: str) -> Any:
        stream = self._file_system(path).open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> None:
        """Create a JSON file without exposing partial content. Raise `ConcurrentWriteError` if it already exists.

        This is safe against concurrent writers only on file systems with atomic rename, such as HDFS.
        """
        file_system = self._file_system(path)
        target_path = self._path(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if file_system.exists(target_path) or not file_system.rename(
            temp_path, target_path
        ):
            raise ConcurrentWriteError(f"{path} has been written by another run")

    def _glob(self, pattern: str):
        return self._file_system(pattern).globStatus(self._path(pattern)) or []

    def _file_system(self, path: str):
        return self._path(path).getFileSystem(self._configuration)
