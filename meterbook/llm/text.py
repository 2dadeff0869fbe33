"""Text column expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
WORD_PATTERN = f"{NON_WHITESPACE_PATTERN}+"


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text, on ASCII whitespace by default. Null text yields an empty array."""
    return F.regexp_extract_all(empty_if_null(text), F.lit(pattern), 0)


def lines(text: Column | str) -> Column:
    """Split text on line feeds, keeping empty lines. Null text yields one empty line."""
    return F.split(empty_if_null(text), "\n")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def has_word(text: Column) -> Column:
    """Check whether the text contains anything other than ASCII whitespace."""
    return trim_whitespace(text) != ""


def positions(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(values: Column, dtype: str = "bigint") -> Column:
    """Sum an array, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(dtype), lambda acc, x: acc + x)
