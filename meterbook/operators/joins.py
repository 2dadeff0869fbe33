"""Shared join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of salt buckets used to spread a hot key across tasks.
NUM_SALT_BUCKETS = 64

# Maximum row count for replicating an entire lookup to every salt bucket.
SMALL_LOOKUP_MAX_ROWS = 1000

# Maximum row count for broadcasting a stored lookup (about 12 MB as a hash table).
BROADCAST_MAX_ROWS = 50_000

# Maximum size of the filter in `split_by_bloom_filter`, in 64-bit words (2 MB).
_BLOOM_FILTER_WORDS = 1 << 18


def attach(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup` to `rows` using null-safe equality on the join keys `on`.

    Use this wherever `rows` may be skewed. There is no broadcast hint: Spark broadcasts the
    lookup if it is small enough, and otherwise splits hot keys across tasks. That skew join
    optimization requires both sides to come directly from their own shuffles. A regular join
    would reuse the partitioning of a lookup just grouped by `on`, which disables it. A null-safe
    join hashes its keys differently, so the optimization still applies.
    """
    key_aliases = {column: f"_other_{column}" for column in on}
    condition = F.expr(
        " AND ".join(f"`{left}` <=> `{right}`" for left, right in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def attach_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: Column | None = None,
) -> DataFrame:
    """Join like `attach`, salting each hot key into `NUM_SALT_BUCKETS` buckets by row hash.

    Spark detects skew by compressed size, so it misses hot keys whose rows compress well. `hot`
    is a predicate on the join keys. Matching lookup rows are replicated to every bucket, and
    Spark ignores that replication when deciding to broadcast. So if `hot` is omitted, all keys
    are salted only for a small lookup. Otherwise `build_hot_key_condition` finds the hot keys
    with an extra pass over `rows`.
    """
    if hot is None and not has_at_most_rows(lookup, SMALL_LOOKUP_MAX_ROWS):
        hot = build_hot_key_condition(rows, on)
    num_buckets = (
        F.lit(NUM_SALT_BUCKETS)
        if hot is None
        else F.when(hot, NUM_SALT_BUCKETS).otherwise(1)
    )
    # The salt must be deterministic, and floating-point sums can change when a task is retried.
    hash_columns = [
        name
        for name, dtype in rows.dtypes
        if "double" not in dtype and "float" not in dtype
    ]
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*hash_columns), num_buckets))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return attach(salted_df, replicated_lookup, [*on, "_salt"], how).drop("_salt")


def build_hot_key_condition(rows: DataFrame, on: Sequence[str]) -> Column:
    """Build a predicate that matches the `NUM_SALT_BUCKETS` most frequent keys.

    No other key can account for more than 1 / `NUM_SALT_BUCKETS` of the rows.
    """
    # Cast to string so that numeric keys of different widths hash the same on both join sides.
    key_hash = F.xxhash64(*(F.col(column).cast("string") for column in on))
    top_keys = (
        rows.groupBy(key_hash).count().orderBy(F.desc("count")).take(NUM_SALT_BUCKETS)
    )
    return key_hash.isin([hash_value for hash_value, _ in top_keys])


def has_at_most_rows(rows: DataFrame, max_rows: int) -> bool:
    """Return whether the row count is at most `max_rows`, reading only as much as needed."""
    return len(rows.select().take(max_rows + 1)) <= max_rows


def hint_shuffle_join_if_large(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill, if `lookup` has too many rows to broadcast.

    Spark estimates a stored table's size from its compressed files. The broadcast hash table is
    many times larger, and several copies of it must fit in a single process.
    """
    return (
        lookup if has_at_most_rows(lookup, BROADCAST_MAX_ROWS) else lookup.hint("merge")
    )


def prefilter_by_bloom_filter(
    rows: DataFrame, reference_df: DataFrame, key: str
) -> DataFrame:
    """Keep rows whose hashed `key` is in `reference_df`, plus false positives, with no shuffle."""
    return split_by_bloom_filter(rows, reference_df, key)[0]


def split_by_bloom_filter(
    rows: DataFrame, reference_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches on the hash column `key`.

    Each key in `reference_df` sets one bit in a fixed-size Bloom filter, which is broadcast.
    """
    word_index = F.pmod(F.shiftright(key, 6), F.lit(_BLOOM_FILTER_WORDS)).alias("_word")
    bit_mask = F.expr(f"shiftleft(1L, int(`{key}` & 63))")
    bloom_filter = reference_df.groupBy(word_index).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    is_set = F.coalesce(bit_mask.bitwiseAND(F.col("_bits")) != 0, F.lit(False))
    return joined_df.filter(is_set).select(*rows.columns), joined_df.filter(
        ~is_set
    ).select(*rows.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
