"""Versioned storage with atomic commits: reruns replace results, and interrupted writes are never visible.

Each write goes to a new run directory and is then committed by creating a small manifest that
lists the active directories::

    catalog/run=00000001-5f0c2a9e/part-....parquet
    catalog/run=00000002-b41d77c0/part-....parquet
    catalog/_versions/00000002.json

Readers use the latest manifest, so they always see a consistent snapshot. Nothing is deleted;
`unused_locations` lists the directories that can be. Each artifact supports one writer at a time.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Literal, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from shelfcast.errors import InputError
from shelfcast.session import materialize_and_observe, create_small_df
from shelfcast.sources.files import HadoopFileSystem
from shelfcast.sources.schemas import Schema, enforce_schema, to_ddl

VersionMetadata = Mapping[str, Any]
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_RUN_COLUMN = "run"

# CSV options that round-trip any string: quotes are escaped by doubling, backslashes and leading or
# trailing whitespace are preserved, and fields may contain line breaks.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_LF_OPTIONS = {**CSV_OPTIONS, "lineSep": "\n"}
# Multiline CSV files cannot be split across tasks, so limit the number of records per file.
_WRITE_OPTIONS = {"csv": {**_CSV_LF_OPTIONS, "maxRecordsPerFile": 100_000}}
_READ_OPTIONS = {
    "csv": {**_CSV_LF_OPTIONS, "multiLine": True, "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}


@dataclass(frozen=True)
class Version:
    """The manifest of one committed version. `note` holds writer-defined metadata for tracking progress.

    `runs` holds per-write metadata for append-only tables. A nonzero `since` marks an incremental
    view containing only the directories added after that version.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: Schema = field(default_factory=dict)
    note: VersionMetadata = field(default_factory=dict)
    runs: Mapping[str, VersionMetadata] = field(default_factory=dict)
    since: int = 0

    @property
    def partitions(self) -> set[str]:
        return {_parse_partition_value(folder) for folder in self.folders}


class VersionedArtifact:
    """A directory containing the committed versions of an artifact, such as a fitted model."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark)
        self._newest_seen = 0

    def version(self, version_number: int | None = None) -> Version:
        """Return the given version, or the latest by default. Version 0 is the state before the first write."""
        version_number = self._newest() if version_number is None else version_number
        return (
            Version(**self._files.read_json(self._version_file(version_number)))
            if version_number
            else Version()
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def is_made_from(self, source: str | None) -> bool:
        """Return whether the latest version's metadata records `source`. None means unknown and never matches."""
        return source is not None and self.version().note.get("source") == source

    def locations(self) -> list[str]:
        """Return the directories of the latest version, for external readers."""
        return [
            f"{self.path}/{folder}" for folder in self._required(self.version()).folders
        ]

    def unused_locations(self) -> list[str]:
        """Return earlier run directories that the latest version does not reference, for storage cleanup."""
        current = self.version()
        active_runs = set(map(run_of, current.folders))
        past_runs = [
            run
            for run in self._files.names(f"{self.path}/{_RUN_COLUMN}=*")
            if run < f"{_RUN_COLUMN}={current.number + 1:08}"
        ]
        return [f"{self.path}/{run}" for run in past_runs if run not in active_runs]

    def save(
        self, write_fn: Callable[[str], None], note: VersionMetadata | None = None
    ) -> None:
        """Call `write_fn` with a new run directory and commit its output as the next version."""
        current = self.version()
        run = self._new_run(current)
        write_fn(f"{self.path}/{run}")
        self._publish(Version(current.number + 1, [run], note=note or {}))

    def _newest(self) -> int:
        """Find the latest version number by exponential search. Numbers are contiguous, so no listing is needed."""
        step = 1
        while step:
            if self._files.exists(self._version_file(self._newest_seen + step)):
                self._newest_seen, step = self._newest_seen + step, step * 2
            else:
                step //= 2
        return self._newest_seen

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:08}.json"

    def _required(self, version: Version) -> Version:
        if version.number == 0:
            raise InputError(f"nothing has been stored at {self.path}")
        return version

    def _new_run(self, current: Version) -> str:
        return f"{_RUN_COLUMN}={current.number + 1:08}-{uuid.uuid4().hex[:8]}"

    def _publish(self, version: Version) -> None:
        self._files.create_json(self._version_file(version.number), asdict(version))


class StoredTable(VersionedArtifact):
    """A versioned table stored as Parquet, CSV with a header or JSON Lines, optionally partitioned by `partition_by`.

    Each version records its schema, so reads never infer types. If `schema` is given, writes are
    validated against it and the table reads as empty before the first write. Use `clustered` for
    tables with many partitions: it rebalances rows by the partition column before writing, so the
    task count scales with partition size. Use `partition_values` for tables with few partitions: it
    lists every possible value, and each is written separately to avoid a sort on the partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        *,
        file_format: Literal["parquet", "csv", "json"] = "parquet",
        partition_by: str | None = None,
        clustered: bool = False,
        partition_values: Collection[str] = (),
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self.file_format = file_format
        self.partition_by = partition_by
        self.clustered = clustered
        self.partition_values = partition_values

    def read(
        self,
        partitions: Iterable[int | str] | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Read `version`, or the latest by default. If `partitions` is given, only their directories are listed."""
        version = version or self.version()
        schema = self.schema or self._required(version).schema
        folders = version.folders
        if partitions is not None:
            requested_partitions = {str(value) for value in partitions}
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in requested_partitions
            ]
        if not folders:
            return create_small_df(self.spark, [], schema)
        df = self.spark.read.load(
            [f"{self.path}/{folder}" for folder in folders],
            self.file_format,
            to_ddl({**schema, _RUN_COLUMN: "string"}),
            basePath=self.path,
            **_READ_OPTIONS.get(self.file_format, {}),
        )
        return df.selectExpr(*schema)

    def written_since(self, version_number: int) -> Version:
        """Return the latest version, restricted to the directories added after `version_number`."""
        current = self.version()
        previous_folders = set(self.version(version_number).folders)
        return replace(
            current,
            folders=[
                folder for folder in current.folders if folder not in previous_folders
            ],
            since=version_number,
        )

    def replace(self, df: DataFrame, note: VersionMetadata | None = None) -> Self:
        return self._write(df, note, keep=lambda folder, written: False)

    def replace_partitions(
        self,
        df: DataFrame,
        note: VersionMetadata | None = None,
        extra_partitions: Collection[str] = (),
    ) -> Self:
        """Overwrite the partitions present in `df` or listed in `extra_partitions`, leaving the others untouched."""
        return self._write(
            df,
            note,
            keep=lambda folder, written: _parse_partition_value(folder)
            not in {*written, *extra_partitions},
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        note: VersionMetadata | None = None,
    ) -> Self:
        """Upsert `changes_df` by overwriting the affected partitions with `merge_fn(existing_df, changes_df)`."""
        if self.partition_by is None or not self.exists():
            return self.replace(merge_fn(self.read(), changes_df), note)
        changes_df, affected_partitions = materialize_and_observe(
            changes_df, f"collect_set({self.partition_by})"
        )
        return self.replace_partitions(
            merge_fn(self.read(affected_partitions), changes_df), note
        )

    def _write(
        self,
        df: DataFrame,
        note: VersionMetadata | None,
        keep: Callable[[str, set[str]], bool],
    ) -> Self:
        if self.schema:
            df = enforce_schema(df, self.schema, f"the rows for {self.path}")
        current = self.version()
        written_folders = self._write_run(df, self._new_run(current))
        written_partitions = {
            _parse_partition_value(folder) for folder in written_folders
        }
        retained_folders = [
            folder for folder in current.folders if keep(folder, written_partitions)
        ]
        self._publish(
            Version(
                current.number + 1,
                retained_folders + written_folders,
                dict(df.dtypes),
                note or {},
            )
        )
        return self

    def _write_run(self, df: DataFrame, run: str) -> list[str]:
        run_path = f"{self.path}/{run}"
        options = _WRITE_OPTIONS.get(self.file_format, {})
        if self.partition_values:
            written_folders = []
            for value in sorted(self.partition_values):
                folder = f"{self.partition_by}={value}"
                observation = Observation()
                partition_df = df.where(col(self.partition_by) == value).drop(
                    self.partition_by
                )
                partition_df = partition_df.observe(
                    observation, expr("count(*) AS rows")
                )
                partition_df.write.save(
                    f"{run_path}/{folder}", self.file_format, **options
                )
                if observation.get["rows"]:
                    written_folders.append(f"{run}/{folder}")
            return written_folders
        if self.clustered:
            df = df.hint("rebalance", self.partition_by)
        df.write.save(
            run_path, self.file_format, partitionBy=self.partition_by, **options
        )
        if self.partition_by is None:
            return [run]
        return [
            f"{run}/{name}"
            for name in self._files.names(f"{run_path}/{self.partition_by}=*")
        ]


def run_of(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
