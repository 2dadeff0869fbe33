"""Helpers for the provider's date formats. All are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_number(day: date) -> int:
    """Convert a date to a yyyyMMdd integer."""
    return day.year * 10_000 + day.month * 100 + day.day


def date_from_number(number: Column) -> Column:
    """Convert a yyyyMMdd integer to a date, or null if it is not a valid eight-digit date.

    Arithmetic is several times faster than string parsing, and this runs on every
    ledger line.
    """
    year = (number / 10_000).cast("int")
    month = (number / 100).cast("int") % 100
    day = number % 100
    is_valid_month = number.between(1000_01_01, 9999_12_31) & month.between(1, 12)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(
        is_valid_month,
        F.when(day.between(1, days_in_month), F.make_date(year, month, day)),
    )


def is_in_dates(days: Iterable[date], column: str = "usage_date") -> Column:
    """Check whether a date column is in `days`. `isin` fails on dates before the year 1000."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return F.expr(f"`{column}` IN ({date_literals})") if date_literals else F.lit(False)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal. A plain literal would be read in the system time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def month_start(day: Column | str = "usage_date") -> Column:
    """Truncate a date to the first day of its month, aliased as `month_start`."""
    return F.trunc(day, "month").alias("month_start")


def midnight_text(day: Column) -> Column:
    """Format a date as a midnight timestamp string, such as 2025-01-20T00:00:00."""
    return F.concat(day.cast("string"), F.lit("T00:00:00"))
