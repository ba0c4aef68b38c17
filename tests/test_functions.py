"""Tests for parsing and date arithmetic. All malformed strings are synthetic."""

import csv
import io
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit
from shelfcast.functions.expressions import double
from shelfcast.functions.parsing import (
    parse_code,
    parse_decimal,
    parse_integer,
    parse_text,
    parse_time,
)
from shelfcast.functions.periods import (
    continuous_week,
    month_index,
    seconds_between,
    week_number,
    whole_days,
)
from shelfcast.session import create_small_df


def apply_column_function(spark, func, values, dtype="string"):
    df = create_small_df(spark, [[value] for value in values], f"value {dtype}")
    return [row[0] for row in df.select(func(F.col("value"))).collect()]


def test_parses_day_first_timestamps_with_optional_zero_padding(spark):
    expected = {
        "01.02.2020 9:05:00": datetime(2020, 2, 1, 9, 5),
        "1.2.2020 9:5:7": datetime(2020, 2, 1, 9, 5, 7),
        "29.02.2020 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
        "01.01.1900 00:00:00": datetime(1900, 1, 1),
    }
    assert apply_column_function(spark, parse_time, expected) == list(expected.values())


def test_invalid_timestamps_parse_to_null(spark):
    inputs = [
        None,
        "",
        "--",
        "bad",
        "2020-02-01",
        "2020-02-01 09:05:00",
        "01.02.2020",
        "01.02.2020 9:05",
    ]
    invalid_dates = (
        "29.02.2019",
        "00.01.2020",
        "01.13.2020",
        "01.02.1899",
        "1.2.2100",
        "1.2.20",
    )
    inputs += [f"{day} 9:05:00" for day in invalid_dates]
    inputs += [
        f"01.02.2020 {time}"
        for time in (
            "24:00:00",
            "9:60:00",
            "23:59:60",
            "009:05:00",
            "9:05:00.5",
            "９:05:00",
        )
    ]
    inputs += [
        " 01.02.2020 9:05:00",
        "01.02.2020 9:05:00 ",
        "01.02.2020 9:05:00\n",
        "01.02.2020  9:05:00",
    ]
    assert apply_column_function(spark, parse_time, inputs) == [None] * len(inputs)


def test_seconds_between_ignores_dst_in_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    start_time = parse_time(lit("28.03.2020 2:30:00"))
    end_times = ["29.03.2020 2:30:00", "30.03.2020 2:30:00"]
    elapsed = apply_column_function(
        session, lambda col: seconds_between(start_time, parse_time(col)), end_times
    )
    assert elapsed == [86_400, 172_800]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parse_code,
            {
                "СК000007": 7,
                "CK7": 7,
                "СК7  ": 7,
                "00-00045": -45,
                "📦\n5": 5,
                "--" + "9" * 18: 10**18 - 1,
            },
            [
                None,
                "",
                "<NULL>",
                "С7",
                "СК+7",
                "СК 7",
                "СК7\n",
                "СК7.0",
                "СК" + "9" * 19,
            ],
        ),
        (
            parse_integer,
            {"12": 12, "12.0": 12, "-0017": -17},
            ["12.00", "12.", "12.5", " 12", "+12", "1e3"],
        ),
        (
            parse_decimal,
            {"12": 12.0, "-1.50": -1.5, "3.": 3.0},
            ["1,5", ".5", "2 шт", "1e3", "NaN", "1.5d"],
        ),
        (
            parse_text,
            {" ": " ", "NA": "NA", "<null>": "<null>", "x<NULL>": "x<NULL>"},
            [None, "", "<NULL>"],
        ),
    ],
)
def test_parsers_accept_only_expected_format(spark, parse, readable, unreadable):
    assert apply_column_function(spark, parse, [*readable, *unreadable]) == [
        *readable.values(),
        *[None] * len(unreadable),
    ]


def test_week_numbering_schemes_differ_only_at_year_boundaries(spark):
    expected = {
        date(2017, 12, 31): [0, 0, -1],
        date(2018, 1, 1): [1, 1, 0],
        date(2018, 12, 30): [52, 52, 11],
        date(2018, 12, 31): [1, 53, 11],
        date(2019, 12, 30): [53, 105, 23],
        date(2020, 9, 21): [143, 143, 32],
        date(2021, 1, 1): [209, 157, 36],
    }
    period_funcs = week_number, continuous_week, month_index
    actual = apply_column_function(
        spark,
        lambda day: array(*[func(day) for func in period_funcs]),
        expected,
        "date",
    )
    assert actual == list(expected.values())


def test_whole_days_rounds_down(spark):
    durations = [
        timedelta(hours=hours) // timedelta(seconds=1)
        for hours in (2, 24, 47, -1, -24, -25)
    ]
    assert apply_column_function(spark, whole_days, durations, "bigint") == [
        0,
        1,
        1,
        -1,
        -1,
        -2,
    ]


def test_doubles_round_trip_through_sql_literals(spark):
    values = [0.1, -1e-300, 1 / 3, 1e22, float("inf"), None]
    assert list(spark.range(1).selectExpr(*map(double, values)).first()) == values
