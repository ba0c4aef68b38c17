"""Parsers for exported values. Each returns null for missing or malformed input and never raises."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_replace,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Placeholders that the source system writes for missing values.
NULL_STRINGS = ("", "<NULL>")

# Export formats: "01.02.2020 9:05:00", "СК000007", "12" or "12.0", and "-1.5".
_TIMESTAMP_PATTERN = (
    r"\A(\d{1,2})\.(\d{1,2})\.((?:19|20)\d\d)( \d{1,2}:\d{1,2}:\d{1,2})\z"
)
_CODE_PATTERN = r"(?s)\A..-?\d{1,18} *\z"
_INTEGER_PATTERN = r"\A-?\d{1,18}(?:\.0)?\z"
_DECIMAL_PATTERN = r"\A-?\d{1,18}(?:\.\d*)?\z"


def has_text(text: Column, null_strings: tuple[str, ...] = NULL_STRINGS) -> Column:
    return text.isNotNull() & ~text.isin(*null_strings)


def is_finite(number: Column) -> Column:
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return number.isNotNull() & (F.abs(number) < float("inf"))


def has_value(
    column: Column, data_type: DataType, null_strings: tuple[str, ...] = NULL_STRINGS
) -> Column:
    """Return false for null, NaN, infinity and any of `null_strings`, and true otherwise."""
    if isinstance(data_type, StringType):
        return has_text(column, null_strings)
    if isinstance(data_type, DoubleType | FloatType):
        return is_finite(column)
    return column.isNotNull()


def parse_text(text: Column) -> Column:
    return when(has_text(text), text)


def parse_time(text: Column) -> Column:
    """Parse a day-first timestamp without a time zone.

    A single regex validates the format and puts the fields in ISO order; non-matching input becomes
    "--". The cast then rejects invalid dates and times. Unlike parsing with a datetime pattern, this
    is independent of the session time zone and time parser policy.
    """
    iso_text = regexp_replace(text, f"{_TIMESTAMP_PATTERN}|(?s:.+)", "$3-$2-$1$4")
    return nullif(iso_text, lit("--")).try_cast("timestamp_ntz")


def may_be_in_months(text: Column, months: Sequence[date]) -> Column:
    """Match all timestamps in `months`, with few false positives. Much cheaper than parsing, and supports pushdown."""
    return reduce(
        or_,
        [text.contains(f"{month.month}.{month.year} ") for month in months],
        lit(False),
    )


def is_valid_code(text: Column) -> Column:
    return text.rlike(_CODE_PATTERN)


def parse_code_number(code: Column) -> Column:
    """Extract the number after the two-character prefix. The input must satisfy `is_valid_code`."""
    return substr(code, lit(3)).try_cast("bigint")


def parse_code(text: Column) -> Column:
    return when(is_valid_code(text), parse_code_number(text))


def parse_integer(text: Column) -> Column:
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_decimal(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
