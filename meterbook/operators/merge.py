"""Deduplication, uniqueness checks and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_ERROR_EXAMPLES = 5


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique appears in multiple rows."""


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order` values.

    Null keys are grouped like any other value. Partial aggregation means each task shuffles only
    one row per key, regardless of how many duplicates it holds.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(latest).select(*keys, "_best.*").select(*df.columns)


def aggregate_min_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with the minimum non-null value of every other column."""
    min_exprs = [
        F.min(column).alias(column) for column in df.columns if column not in keys
    ]
    return df.groupBy(*keys).agg(*min_exprs)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null `key_value` with its `row_count` and `variant_count`.

    A variant count of 1 means that the rows are exact duplicates.
    """
    variants = df.filter(F.col(key).isNotNull()).groupBy(*df.columns).count()
    return (
        variants.groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variant_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit(key).alias("key_name"), "*")
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise `DuplicateKeyError` if any non-null key appears more than once."""
    examples = [
        row.key_value for row in find_duplicate_keys(df, key).take(_MAX_ERROR_EXAMPLES)
    ]
    if examples:
        raise DuplicateKeyError(
            f"several rows have the same {key}, such as {sorted(examples)}"
        )


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return `target` with `changes` upserted, like a SQL MERGE over all columns.

    Every matched target row is replaced by its change, and unmatched changes are inserted. Null
    keys never match. The keys of `changes` must be unique.
    """
    existing_df = target.select(key, F.struct(*target.columns).alias("old"))
    incoming_df = changes.select(key, F.struct(*target.columns).alias("new"))
    # Update and insert separately: a full outer join supports neither broadcast nor skew splitting.
    updated_df = existing_df.join(incoming_df, key, "left").select(
        F.coalesce("new", "old").alias("row")
    )
    # Semi-join first, or Spark would broadcast all target keys based on compressed file size.
    matched_keys = (
        target.select(key).join(changes.select(key), key, "left_semi").distinct()
    )
    inserted_df = changes.join(matched_keys, key, "left_anti")
    return updated_df.select("row.*").unionByName(inserted_df)
