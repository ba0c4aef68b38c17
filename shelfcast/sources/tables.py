"""Readers for raw tables stored as Parquet or as the source system's CSV exports with headers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from shelfcast.errors import InputError
from shelfcast.functions.parsing import has_text, parse_decimal, parse_integer
from shelfcast.sources.schemas import (
    EXPORT_HEADER_MAPPING,
    TABLES,
    Schema,
    enforce_schema,
    require_columns,
)
from shelfcast.sources.stored import CSV_OPTIONS

_NUMERIC_PARSERS = {"bigint": parse_integer, "double": parse_decimal}
_CORRUPT_RECORD_COLUMN = "misshapen_line"


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options. With multiline fields enabled, Spark cannot split a file across tasks."""

    separator: str = ","
    fields_span_lines: bool = True


@dataclass(frozen=True)
class Tables:
    """A job's raw tables, keyed by name. Each is loaded lazily and validated against its schema.

    A table is read from `<folder>/<name>.parquet`, unless `paths` overrides its location or `given`
    supplies a DataFrame. Paths are read as CSV if they end in `.csv`, or if a `csv` format is set and
    they do not end in `.parquet`. `versions` optionally identifies each supplied DataFrame's version,
    such as a snapshot ID; without it, a job cannot resume from saved results.
    """

    spark: SparkSession
    folder: str | None = None
    paths: Mapping[str, Sequence[str]] = field(default_factory=dict)
    csv: CsvFormat | None = None
    given: Mapping[str, DataFrame] = field(default_factory=dict)
    versions: Mapping[str, str] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        self.check(name)
        return self._opened[name]

    def check(self, *names: str) -> None:
        """Open and validate the tables up front, so that a job fails fast on invalid input."""
        for name in names:
            if name not in self._opened:
                description = (
                    name
                    if name in self.given
                    else f"{name} at {', '.join(self.paths_of(name))}"
                )
                try:
                    self._opened[name] = enforce_schema(
                        self._read(name), TABLES[name], description
                    )
                except AnalysisException as error:
                    raise InputError(
                        f"cannot read {description}: {error.getMessage()}"
                    ) from error

    def paths_of(self, name: str) -> list[str]:
        if name in self.paths:
            return list(self.paths[name])
        if self.folder is None:
            raise InputError(f"no path is given for {name}")
        return [f"{self.folder}/{name}.parquet"]

    def fingerprint(self, *names: str) -> str | None:
        """Return a fingerprint that changes when a table version changes or a file is added, removed or rewritten.

        Return None if a supplied DataFrame has no version, since changes to it cannot be detected.
        """
        parts = [self.versions.get(name) for name in names if name in self.given]
        if paths := [
            path
            for name in names
            if name not in self.given
            for path in self.paths_of(name)
        ]:
            files_df = self.spark.read.load(
                paths, "binaryFile", recursiveFileLookup=True
            )
            parts.append(
                str(
                    files_df.selectExpr(
                        "bit_xor(xxhash64(path, length, modificationTime))"
                    ).first()[0]
                )
            )
        return None if None in parts else " ".join(parts)

    def is_csv(self, name: str) -> bool:
        if name in self.given:
            return False
        path = self.paths_of(name)[0]
        return path.endswith(".csv") or (
            self.csv is not None and not path.endswith(".parquet")
        )

    def refused_lines(self, name: str) -> DataFrame:
        """Return the records that `read_csv` rejects, with their fields as strings and a `reason` column."""
        parsed_df = _parse_csv_lines(
            self.spark, self.paths_of(name), TABLES[name], self.csv or CsvFormat()
        )
        return parsed_df.where("reason IS NOT NULL")

    def _read(self, name: str) -> DataFrame:
        if self.is_csv(name):
            return read_csv(
                self.spark, self.paths_of(name), TABLES[name], self.csv or CsvFormat()
            )
        return (
            self.given[name]
            if name in self.given
            else self.spark.read.parquet(*self.paths_of(name))
        )


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: Schema,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read CSV files into the given schema, accepting any column order and the source system's header names.

    As in export ingestion, a record is rejected if it has the wrong number of fields or a numeric
    value that is present but cannot be parsed. All files must have the same header.
    """
    numeric_columns = {
        name: _NUMERIC_PARSERS[dtype](col(name))
        for name, dtype in schema.items()
        if dtype in _NUMERIC_PARSERS
    }
    return (
        _parse_csv_lines(spark, paths, schema, csv_format)
        .where("reason IS NULL")
        .withColumns(numeric_columns)
        .select(*schema)
    )


def _parse_csv_lines(
    spark: SparkSession, paths: Sequence[str], schema: Schema, csv_format: CsvFormat
) -> DataFrame:
    reader = spark.read.options(
        **CSV_OPTIONS,
        sep=csv_format.separator,
        multiLine=csv_format.fields_span_lines,
        enforceSchema=False,
    )
    header_schema = reader.csv(list(paths)).schema
    # Disable column pruning: Spark only checks a record's field count when it parses every field.
    reader = reader.options(
        columnPruning=False, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    raw_df = reader.csv(
        list(paths), header_schema.add(_CORRUPT_RECORD_COLUMN, "string")
    ).withColumnsRenamed(EXPORT_HEADER_MAPPING)
    require_columns(raw_df, schema, ", ".join(paths))
    # Spark disallows queries that reference only the corrupt record column, so include a second column.
    is_malformed = concat(
        _CORRUPT_RECORD_COLUMN, coalesce(next(iter(schema)), lit(""))
    ).isNotNull()
    rejection_reasons = [when(is_malformed, "wrong number of fields")] + [
        when(
            has_text(col(name)) & _NUMERIC_PARSERS[dtype](col(name)).isNull(),
            f"unreadable {name}",
        )
        for name, dtype in schema.items()
        if dtype in _NUMERIC_PARSERS
    ]
    return raw_df.select(
        *schema, _CORRUPT_RECORD_COLUMN, coalesce(*rejection_reasons).alias("reason")
    )
