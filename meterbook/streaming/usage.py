"""Streaming jobs for usage records: deduplicated daily totals and overload alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.amounts import SECONDS_PER_DAY, sum_columns
from meterbook.functions.dates import is_in_dates
from meterbook.functions.keys import FINGERPRINT_COLUMNS, fingerprint, name_key
from meterbook.model.facts import USAGE, get_dated_records
from meterbook.model.star import CostModel
from meterbook.operators.joins import (
    attach,
    prefilter_by_bloom_filter,
    split_by_bloom_filter,
    union_by_name,
)
from meterbook.periods import shift_days
from meterbook.scratch import cached
from meterbook.sources.schemas import get_content_columns
from meterbook.sources.tables import collect_distinct_dates
from meterbook.streaming.base import StreamJob, add_to_totals, append_once

_SLIDE_DURATION = "6 hours"


class DailyUsage(StreamJob):
    """Aggregate deduplicated usage per day, capacity, workspace and operation.

    A record is a duplicate if it matches an earlier one on every column except `landed_at`.
    Fingerprints of counted records are stored by date, so duplicates are detected however late
    they arrive. Detection uses only the fingerprints, so other records are shuffled only once.
    """

    inputs = ("usage_records",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counted = self._table(
            "counted",
            "usage_date date, fingerprint_high bigint, fingerprint_low bigint",
        )
        self.daily = self._table(
            "daily",
            """usage_date date, capacity_id string, workspace_id string, operation_key string,
            row_count bigint, sum_cu double, sum_duration double""",
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return records_df.select(*get_content_columns("usage_records")).dropna(
            subset=["usage_ts"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Fingerprints are written last, so a batch retried before that write finds the same rows.
        if self.counted.has_batch(batch_id):
            return
        key_cols = ["usage_date", "capacity_id", "workspace_id"]
        hashed_df = get_dated_records(
            batch_df.withColumns(fingerprint(batch_df.columns))
        ).select(
            *FINGERPRINT_COLUMNS,
            *key_cols,
            name_key("operation_name").alias("operation_key"),
            *USAGE.amounts,
        )
        history_df = prefilter_by_bloom_filter(
            self.counted.read_days(collect_distinct_dates(hashed_df)),
            hashed_df,
            FINGERPRINT_COLUMNS[0],
        )
        fingerprints_df = union_by_name(
            [
                hashed_df.select(*history_df.columns),
                history_df.withColumn("old", F.lit(True)),
            ]
        )
        duplicate_flags_df = fingerprints_df.groupBy(*history_df.columns).agg(
            (F.count("*") > 1).alias("repeated"), (F.count("old") > 0).alias("known")
        )
        with cached(duplicate_flags_df):
            possible_duplicates_df, unique_df = split_by_bloom_filter(
                hashed_df, duplicate_flags_df.filter("repeated"), FINGERPRINT_COLUMNS[0]
            )
            already_counted_df = duplicate_flags_df.filter("repeated AND known")
            deduplicated_df = possible_duplicates_df.distinct().join(
                already_counted_df, list(FINGERPRINT_COLUMNS), "left_anti"
            )
            increments_df = (
                union_by_name([unique_df, deduplicated_df])
                .drop(*FINGERPRINT_COLUMNS)
                .withColumn("row_count", F.lit(1))
            )
            new_fingerprints_df = duplicate_flags_df.filter("NOT known").select(
                *history_df.columns
            )
            if affected_dates := collect_distinct_dates(new_fingerprints_df):
                add_to_totals(
                    self.daily,
                    increments_df,
                    ["row_count", *USAGE.amounts],
                    batch_id,
                    affected_dates,
                )
                append_once(self.counted, new_fingerprints_df, batch_id)

    def result(self) -> DataFrame:
        return self.daily.read()


class OverloadAlerts(StreamJob):
    """Flag 24-hour windows, sliding every six hours, in which a capacity's usage exceeds its size.

    Per-batch totals are stored in six-hour buckets, and windows overlapping an affected date are
    re-evaluated. Late-arriving rows can therefore raise an alert, and corrections can retract it.
    """

    inputs = ("usage_records",)

    def __init__(self, spark: SparkSession, folder: str, model: CostModel) -> None:
        super().__init__(spark, folder)
        self.sizes = model.sized_capacities
        self.steps = self._table(
            "steps",
            "usage_date date, capacity_id string, step_start timestamp_ntz, sum_cu double",
        )
        self.alerts = self._table(
            "alerts",
            """start_date date, capacity_id string, window_start timestamp_ntz,
            window_end timestamp_ntz, sum_cu double, load_ratio double""",
            "start_date",
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return records_df.select("capacity_id", "usage_ts", "sum_cu").dropna()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bucket_totals_df = (
            batch_df.groupBy(
                "capacity_id",
                F.window("usage_ts", _SLIDE_DURATION)["start"].alias("step_start"),
            )
            .agg(*sum_columns("sum_cu"))
            .withColumn("usage_date", F.col("step_start").cast("date"))
        )
        if affected_dates := append_once(self.steps, bucket_totals_df, batch_id):
            start_dates = set(affected_dates) | shift_days(affected_dates, -1)
            self.alerts.replace_days(start_dates, self._overloads(start_dates))

    def result(self) -> DataFrame:
        return self.alerts.read().drop("start_date")

    def _overloads(self, start_dates: set[date]) -> DataFrame:
        """Return overloaded windows starting on the given dates. Each ends by the following day."""
        bucket_totals_df = self.steps.read_days(
            start_dates | shift_days(start_dates, 1)
        )
        start = F.col("window.start")
        end = F.col("window.end")
        return (
            attach(bucket_totals_df, self.sizes, ["capacity_id"], "inner")
            .groupBy(
                "capacity_id",
                "units",
                F.window("step_start", "24 hours", _SLIDE_DURATION),
            )
            .agg(*sum_columns("sum_cu"))
            .select(
                start.cast("date").alias("start_date"),
                "capacity_id",
                start.alias("window_start"),
                end.alias("window_end"),
                "sum_cu",
                (F.col("sum_cu") / (F.col("units") * SECONDS_PER_DAY)).alias(
                    "load_ratio"
                ),
            )
            .filter((F.col("load_ratio") > 1) & is_in_dates(start_dates, "start_date"))
        )
