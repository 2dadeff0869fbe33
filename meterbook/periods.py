"""Date ranges for the calendar, load windows and reporting periods."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`. It is empty if `last` is before `first`."""

    first: date
    last: date

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def month_of(cls, day: date) -> Period:
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    @classmethod
    def ending(cls, last: date, days: int) -> Period:
        return cls(last - timedelta(days=days - 1), last)

    @classmethod
    def spanning(cls, days: Collection[date]) -> Period:
        """Return the shortest period covering all `days`, or an empty period if there are none."""
        return (
            cls(min(days), max(days)) if days else cls.ending(date(1970, 1, 1), days=0)
        )

    @property
    def day_count(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    @property
    def day_before(self) -> date:
        return self.first - timedelta(days=1)

    def days(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(self.day_count)]

    def overlap(self, other: Period) -> Period:
        return Period(max(self.first, other.first), min(self.last, other.last))

    def covers(self, column: str = "usage_date") -> Column:
        """Return a predicate that checks whether a date column falls within the period."""
        return F.col(column).between(self.first, self.last)

    def day_or_null(self, column: str = "usage_date") -> Column:
        """Return the date column with dates outside the period replaced by null."""
        return F.when(self.covers(column), F.col(column))

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"


DEFAULT_CALENDAR = Period.year(2025)


def shift_days(days: Iterable[date], offset: int) -> set[date]:
    """Shift each date by `offset` days, dropping results outside the supported date range.

    Feeds use 0001-01-01 or 9999-12-31 as sentinels for unknown dates; shifting them can overflow.
    """
    ordinals = (day.toordinal() + offset for day in days)
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}
