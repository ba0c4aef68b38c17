"""Week and month numbering, and durations between timestamps."""

from calendar import monthrange
from collections.abc import Container
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, floor, lit, weekofyear

BASE_YEAR = 2018
WEEKS_PER_YEAR = 52
SECONDS_PER_DAY = 86_400
_SUPPORTED_YEARS = range(1900, 2100)


def week_number(time: Column, base_year: int = BASE_YEAR) -> Column:
    """Return the ordering system's week number: the ISO week plus 52 per calendar year since `base_year`.

    ISO and calendar years differ around New Year, so 31 December 2018 falls in week 1. Parseable
    timestamps span two centuries, so there are at most 10,401 distinct weeks.
    """
    return weekofyear(time) + (F.year(time) - base_year) * WEEKS_PER_YEAR


def continuous_week(time: Column, base_year: int = BASE_YEAR) -> Column:
    """Return a sequential week number, starting at 1 in the first ISO week of the base year."""
    days = datediff(time, lit(date.fromisocalendar(base_year, 1, 1)))
    return (floor(days / 7) + 1).cast("int")


@dataclass(frozen=True)
class Calendar:
    """Week numbering scheme: `continuous_week` if `continuous` is set, otherwise `week_number`.

    Only continuous weeks give correct lags across the end of a 53-week year, such as 2020.
    """

    continuous: bool = False
    base_year: int = BASE_YEAR

    def week(self, time: Column) -> Column:
        return (continuous_week if self.continuous else week_number)(
            time, self.base_year
        )

    def months_of(self, weeks: Container[int]) -> list[date]:
        """Return the first day of each month that overlaps any of the given weeks."""
        months = (
            date(year, month, 1) for year in _SUPPORTED_YEARS for month in range(1, 13)
        )
        return [
            month
            for month in months
            if any(
                self.week_of(day) in weeks for day in _sample_days_covering_weeks(month)
            )
        ]

    def week_of(self, day: date) -> int:
        """Return the week number of a Python date or datetime, consistent with `week`."""
        if self.continuous:
            return (
                day.toordinal() - date.fromisocalendar(self.base_year, 1, 1).toordinal()
            ) // 7 + 1
        return day.isocalendar().week + (day.year - self.base_year) * WEEKS_PER_YEAR


def _sample_days_covering_weeks(month: date) -> list[date]:
    return [
        month.replace(day=day)
        for day in (1, 7, 14, 21, 28, monthrange(month.year, month.month)[1])
    ]


def month_index(time: Column, base_year: int = BASE_YEAR) -> Column:
    """Return the zero-based month index, counted from January of the base year."""
    return (F.year(time) - base_year) * 12 + F.month(time) - 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two `timestamp_ntz` values, unaffected by DST in the session time zone."""
    return (end - start).cast("bigint")


def whole_days(seconds: Column) -> Column:
    """Convert seconds to whole 24-hour days, rounding down, so minus one hour gives -1."""
    return floor(seconds / SECONDS_PER_DAY).cast("int")
