"""Parse typed values from rows that arrive as parallel arrays of column names and string cells."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept padding, "NaN", "1d" and partial dates, so validate the format first.
_NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_COMPACT_DATE_PATTERN = r"(?!0000)[0-9]{8}"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def get_cell_by_name(name: str) -> Column:
    """Return the element of `cells` at the first position of `name` in `names`, or null."""
    return F.get("cells", F.array_position("names", name).cast("int") - 1)


def as_number(cell: Column) -> Column:
    """Parse a finite double from integer, decimal or scientific notation."""
    number = _null_unless_matches(cell, _NUMBER_PATTERN).try_cast("double")
    return F.when(F.abs(number) <= sys.float_info.max, number)


def as_whole_number(cell: Column) -> Column:
    """Parse a bigint from digits with an optional sign."""
    return _null_unless_matches(cell, _INTEGER_PATTERN).try_cast("bigint")


def as_date(cell: Column) -> Column:
    """Parse a date in yyyyMMdd format."""
    digits = _null_unless_matches(cell, _COMPACT_DATE_PATTERN)
    return F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def as_time(cell: Column) -> Column:
    """Parse a `timestamp_ntz` in yyyy-MM-ddTHH:mm:ss format."""
    return _null_unless_matches(cell, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def _null_unless_matches(cell: Column, pattern: str) -> Column:
    return F.when(cell.rlike(rf"\A(?:{pattern})\z"), cell)
