"""Shared streaming logic: micro-batch execution and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from meterbook.functions.amounts import net_sum
from meterbook.operators.partitioning import aggregate_by_day
from meterbook.sources.tables import DatePartitionedTable, collect_distinct_dates

# Maximum number of batches that may append files to a partition before it is compacted.
MOST_PIECES = 24


class StreamJob(ABC):
    """Base streaming job. Its checkpoint is stored with its tables, as they must stay in sync."""

    inputs: tuple[str, ...]
    """Names of the raw tables that `start` takes as streams, in argument order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Filter and project the streams before batching, which allows pushdown to the scan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. The batch is replayed after a failure at any point."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 hour', or else with `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has landed since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _table(
        self, name: str, columns: str, day_column: str = "usage_date"
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.folder}/{name}", columns, day_column
        )


def append_once(
    table: DatePartitionedTable, rows: DataFrame, batch_id: int
) -> list[date]:
    """Append a batch idempotently and return its partition dates, even on a replay.

    Intended for a stream's state tables. The cost scales with batch size, not partition size.
    """
    if table.has_batch(batch_id):
        return collect_distinct_dates(rows, table.day_column)
    days = table.append(rows, batch_id)
    table.compact(MOST_PIECES, among=days)
    return days


def add_to_totals(
    table: DatePartitionedTable,
    increment_df: DataFrame,
    amounts: Sequence[str],
    batch_id: int,
    days: list[date] | None = None,
) -> list[date]:
    """Add a batch's `amounts` to the stored totals, using all other columns as the grouping key.

    The batch ID is committed together with the rows, so a replayed batch is not double-counted.
    The affected partition dates are returned either way for downstream steps.
    Unless `days` is given, `increment_df` is evaluated twice and should be cached.
    """
    day_column = table.day_column
    group_keys = [
        day_column,
        *(
            column
            for column in table.declared.names
            if column not in (day_column, *amounts)
        ),
    ]
    double_columns = {
        field.name for field in table.declared if field.dataType == DoubleType()
    }
    agg_exprs = [
        (net_sum(c) if c in double_columns else F.sum(c)).alias(c) for c in amounts
    ]
    days = collect_distinct_dates(increment_df, day_column) if days is None else days
    if days and not table.has_batch(batch_id):
        merged_df = aggregate_by_day(
            table.read_days(days).unionByName(increment_df),
            group_keys,
            agg_exprs,
            len(days),
        )
        table.replace_days(days, merged_df, batch_id, gathered=True)
    return days
