"""Repartitioning helpers for distributing rows across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` by a unique `key` to use all cores.

    Spark sizes tasks by compressed bytes. JSON and HTML compress so well that a file that takes
    minutes to parse gets a single task. The shuffle is cheap compared with the parsing.
    """
    return df.repartition(_get_task_count(df.sparkSession), key)


def aggregate_by_day(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], day_count: int = 1
) -> DataFrame:
    """Aggregate by `keys` for a date-partitioned write. The first key must be the date.

    A regular groupBy scatters each date across all tasks and needs a second shuffle before the
    write. This divides the tasks among `day_count` days, so rows are aggregated in the task that
    writes them. Each day is salted by a hash of all keys, which also spreads a skewed workspace
    or resource. A single day uses a regular groupBy.
    """
    if day_count <= 1:
        return df.groupBy(*keys).agg(*aggregates)
    buckets_per_day = math.ceil(_get_task_count(df.sparkSession) / day_count)
    salted_df = df.withColumn(
        "_slice", F.pmod(F.xxhash64(*keys), F.lit(buckets_per_day))
    )
    partitioned_df = salted_df.repartition(keys[0], "_slice")
    return partitioned_df.groupBy(*keys, "_slice").agg(*aggregates).drop("_slice")


def _get_task_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
