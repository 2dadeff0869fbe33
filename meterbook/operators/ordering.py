"""Window helpers for ranking, running totals and consecutive runs."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterbook.scratch import materialize


def add_running_totals(
    df: DataFrame, order: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a global running total of each amount in `order`, including the current row.

    An unpartitioned window would sort all rows in one task. Instead, the data is range-partitioned
    and summed in parallel, and each partition is offset by the totals of the preceding ones. Only
    those totals, one row per partition, are collected. `order` must have no ties.
    """
    partitioned_df = df.repartitionByRange(*order)
    materialized_df = materialize(
        partitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    sum_exprs = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    partition_totals = {
        row["_slice"]: row
        for row in materialized_df.groupBy("_slice").agg(*sum_exprs).collect()
    }
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def get_offset(name: str) -> Column:
        partition_ids = range(max(partition_totals, default=0))
        subtotals = (
            (partition_totals[i][name] or 0) if i in partition_totals else 0
            for i in partition_ids
        )
        return F.get(F.lit(list(accumulate(subtotals, initial=0))), "_slice")

    running_totals = {
        name: get_offset(name) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return materialized_df.withColumns(running_totals).drop("_slice")


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a 1-based global row number in `order`, without moving all rows to one partition."""
    return add_running_totals(df, order, {output_column: F.lit(1)})


def get_top_n_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based rank in `rank_column`.

    Spark limits each group to `n` rows per task before the shuffle, so no single task receives
    all the rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def add_run_ids(df: DataFrame, window: WindowSpec, continues: Column) -> DataFrame:
    """Add a `run` ID that increments within `window` unless `continues` holds (gaps and islands).

    Each window partition is processed by one task, so use this only for partitions whose size is
    bounded by time, such as one row per day.
    """
    flagged_df = df.withColumn("run", F.when(continues, 0).otherwise(1))
    return flagged_df.withColumn("run", F.sum("run").over(window))


def get_previous_month_value(column: str, partition_columns: Sequence[str]) -> Column:
    """Return a monthly column's value for the calendar month before `month_start`, or null."""
    window = Window.partitionBy(*partition_columns).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return F.when(is_consecutive, F.lag(column).over(window))
