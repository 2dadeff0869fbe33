"""Streaming job for storage records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.dates import month_start
from meterbook.model.facts import get_dated_records, storage_levels
from meterbook.periods import Period
from meterbook.scratch import cached
from meterbook.sources.tables import SnapshotTable
from meterbook.streaming.base import StreamJob, add_to_totals


class StorageLevels(StreamJob):
    """Track the latest and peak storage volume per workspace.

    A daily level may span several batches and be corrected up or down. Summaries are therefore
    stored per month, so a batch only rereads the daily partitions of the months it affects.
    """

    inputs = ("storage_records",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.daily = self._table(
            "daily", "workspace_id string, usage_date date, level_gb double"
        )
        summary_schema = (
            "workspace_id string, last_date date, latest_gb double, peak_gb double"
        )
        self.monthly = self._table(
            "monthly", f"month_start date, {summary_schema}", "month_start"
        )
        self.levels = SnapshotTable(spark, f"{folder}/levels", summary_schema)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return get_dated_records(records_df).select(
            "workspace_id", "usage_date", "static_storage_in_gb"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(storage_levels(batch_df)) as increments_df:
            affected_dates = add_to_totals(
                self.daily, increments_df, ["level_gb"], batch_id
            )
        if months := {Period.month_of(day) for day in affected_dates}:
            levels_df = self.daily.read_days(
                [day for month in months for day in month.days()]
            ).select(
                "workspace_id",
                month_start(),
                F.col("usage_date").alias("last_date"),
                *(F.col("level_gb").alias(name) for name in ("latest_gb", "peak_gb")),
            )
            monthly_df = _merge_summaries(levels_df, "month_start", "workspace_id")
            self.monthly.replace_days([month.first for month in months], monthly_df)
            self.levels.overwrite(_merge_summaries(self.monthly.read(), "workspace_id"))

    def result(self) -> DataFrame:
        return self.levels.read()


def _merge_summaries(summaries_df: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up summaries of shorter periods into one row per `group_cols` key."""
    return summaries_df.groupBy(*group_cols).agg(
        F.max("last_date").alias("last_date"),
        F.max_by("latest_gb", "last_date").alias("latest_gb"),
        F.max("peak_gb").alias("peak_gb"),
    )
