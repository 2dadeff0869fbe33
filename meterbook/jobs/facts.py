"""Daily incremental loads of the billing, usage and storage fact tables.

Each run resumes from the table's watermark (its latest date) and never rereads a loaded date, so
late-arriving rows are excluded until `backfill` or `reload_late` reloads their partitions.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.amounts import net_sum, totals
from meterbook.functions.dates import is_in_dates
from meterbook.model.cadence import BILLING_LOAD_WINDOW, METRICS_LOAD_WINDOW, LoadWindow
from meterbook.model.facts import (
    BILLING_AMOUNTS,
    BILLING_KEY,
    STORAGE,
    USAGE,
    ConsumptionKind,
    daily_billing,
    aggregate_daily_consumption,
    get_dated_lines,
    get_dated_records,
    filter_with_amount,
)
from meterbook.operators.joins import (
    attach,
    attach_salted,
    has_at_most_rows,
    build_hot_key_condition,
    union_by_name,
)
from meterbook.periods import Period
from meterbook.sources.landing import (
    RawSource,
    RawTables,
    filter_landed_by,
    filter_landed_since,
    open_raw,
)
from meterbook.sources.tables import DatePartitionedTable, collect_distinct_dates
from meterbook.sources.warehouse import open_warehouse

log = logging.getLogger(__name__)

# The last date is repeated to simulate a scheduler retry.
RUN_DAYS = (date(2025, 1, 20), date(2025, 3, 1), date(2025, 4, 30), date(2025, 4, 30))
BACKFILL_PERIOD = Period(date(2024, 12, 1), date(2025, 1, 31))
LATE_FROM = date(2025, 5, 1)

# Maximum number of subscriptions to broadcast. This many IDs take about 30 MB once broadcast.
BROADCAST_SCOPES = 200_000


class LoadOutcome(StrEnum):
    """The result of a load run. Only `LOADED` means that data was written."""

    LOADED = "loaded"
    NO_ROWS = "no rows have landed"
    NOTHING_TO_PULL = "nothing to pull"


@dataclass(frozen=True)
class FactLoad:
    """The load definition for a fact table: its date window, source records and aggregation.

    `records` reads the raw records for a period, and `wanted` filters them to those to load.
    `total` takes the records and their day count, and aggregates them into fact rows clustered by date.
    """

    table: str
    amount: str
    cadence: LoadWindow
    records: Callable[[RawTables, Period], DataFrame]
    wanted: Callable[[RawTables, DataFrame], DataFrame]
    total: Callable[[DataFrame, int], DataFrame]

    def run(
        self, raw: RawTables, target: DatePartitionedTable, run_day: date
    ) -> LoadOutcome:
        """Append the dates after the table's watermark, using records landed by `run_day`."""
        period = self.cadence.period_after(target.last_day(), run_day)
        outcome = LoadOutcome.NOTHING_TO_PULL
        if period.day_count:
            records = self.wanted(
                raw, filter_landed_by(self.records(raw, period), run_day)
            )
            loaded_days = target.append(
                self.total(records, period.day_count), gathered=True
            )
            outcome = LoadOutcome.LOADED if loaded_days else LoadOutcome.NO_ROWS
        log.info(
            "%s on %s, days after %s: %s",
            self.table,
            run_day,
            period.day_before,
            outcome,
        )
        return outcome

    def catch_up(
        self, raw: RawTables, target: DatePartitionedTable, run_days: Sequence[date]
    ) -> None:
        """Run the incremental load for each of `run_days` in order."""
        for run_day in run_days:
            self.run(raw, target, run_day)

    def backfill(
        self, raw: RawTables, target: DatePartitionedTable, period: Period
    ) -> None:
        """Overwrite only the partitions in `period`, using all records landed for those dates."""
        records = self.wanted(raw, self.records(raw, period))
        target.replace_days(
            period.days(), self.total(records, period.day_count), gathered=True
        )
        log.info("%s reloaded from %s", self.table, period)

    def reload_late(
        self, raw: RawTables, target: DatePartitionedTable, since: date | None
    ) -> list[date]:
        """Reload the partitions with records landed on or after `since`, and return their dates.

        Only dates within the loaded range are considered, so the watermark does not move.
        """
        late_records = filter_landed_since(
            self.records(raw, Period.spanning(target.days())), since
        )
        affected_days = collect_distinct_dates(self.wanted(raw, late_records))
        if affected_days:
            records = self.records(raw, Period.spanning(affected_days)).filter(
                is_in_dates(affected_days)
            )
            reloaded_df = self.total(self.wanted(raw, records), len(affected_days))
            target.replace_days(affected_days, reloaded_df, gathered=True)
        log.info(
            "%s: %d days reloaded for their late records",
            self.table,
            len(affected_days),
        )
        return affected_days

    def audit(self, raw: RawTables, target: DatePartitionedTable) -> DataFrame:
        """Reconcile the stored amount with the landed amount for each date in the loaded range."""
        landed_df = self.wanted(raw, self.records(raw, Period.spanning(target.days())))
        amount_sources = {"stored_amount": target.read(), "landed_amount": landed_df}
        amounts_df = union_by_name(
            df.select("usage_date", F.col(self.amount).alias(column))
            for column, df in amount_sources.items()
        )
        # Round so that floating-point error in a stored total is not reported as missing data.
        missing_amount = F.round(F.col("landed_amount") - F.col("stored_amount"), 7)
        return (
            amounts_df.groupBy(F.lit(self.table).alias("fact_name"), "usage_date")
            .agg(*totals(*amount_sources))
            .withColumn("missing_amount", missing_amount)
        )


def _read_ledger_lines(raw: RawTables, period: Period) -> DataFrame:
    return get_dated_lines(raw["cost_lines"], period)


def _filter_in_scope(raw: RawTables, lines: DataFrame) -> DataFrame:
    """Filter ledger lines to the in-scope subscriptions.

    A broadcast semi join avoids shuffling the lines. If there are too many scopes to broadcast,
    fall back to a salted shuffle join and pre-aggregate the lines to reduce its input.
    """
    join_keys = ["subscription_id"]
    scopes = raw["billing_scopes"].select("subscription_id")
    if has_at_most_rows(scopes, BROADCAST_SCOPES):
        return attach(lines, F.broadcast(scopes), join_keys, "left_semi")
    agg_exprs = [net_sum(column).alias(column) for column in BILLING_AMOUNTS]
    aggregated_df = lines.groupBy(*join_keys, *BILLING_KEY).agg(*agg_exprs)
    # Use an inner join because the optimizer would push a semi join below the aggregation.
    return attach_salted(
        aggregated_df,
        scopes.distinct(),
        join_keys,
        "inner",
        build_hot_key_condition(lines, join_keys),
    )


def _build_consumption_load(kind: ConsumptionKind) -> FactLoad:
    return FactLoad(
        kind.fact,
        kind.charged_amount,
        METRICS_LOAD_WINDOW,
        records=lambda raw, period: get_dated_records(raw[kind.records], period),
        wanted=lambda _, records: filter_with_amount(records, kind),
        total=lambda records, day_count: aggregate_daily_consumption(
            records, kind, day_count
        ),
    )


BILLING_LOAD = FactLoad(
    "billing",
    "pre_tax_cost",
    BILLING_LOAD_WINDOW,
    _read_ledger_lines,
    _filter_in_scope,
    daily_billing,
)
USAGE_LOAD = _build_consumption_load(USAGE)
STORAGE_LOAD = _build_consumption_load(STORAGE)
FACT_LOADS = {load.table: load for load in (BILLING_LOAD, USAGE_LOAD, STORAGE_LOAD)}


def billing_ingest(
    spark: SparkSession,
    source: RawSource,
    *,
    run_days: Sequence[date] = RUN_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Load daily billing for in-scope subscriptions on each run day, and return the table."""
    return _run_loads(BILLING_LOAD, spark, source, run_days, target).read()


def usage_ingest(
    spark: SparkSession,
    source: RawSource,
    *,
    run_days: Sequence[date] = RUN_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Load daily compute usage per item and operation on each run day, and return the table."""
    return _run_loads(USAGE_LOAD, spark, source, run_days, target).read()


def storage_ingest(
    spark: SparkSession,
    source: RawSource,
    *,
    run_days: Sequence[date] = RUN_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Load daily storage per workspace and operation on each run day, and return the table."""
    return _run_loads(STORAGE_LOAD, spark, source, run_days, target).read()


def usage_backfill(
    spark: SparkSession,
    source: RawSource,
    *,
    period: Period = BACKFILL_PERIOD,
    run_days: Sequence[date] = RUN_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Run `usage_ingest`, backfill `period` to include late-arriving rows, and return the table."""
    raw = open_raw(spark, source)
    table = _run_loads(USAGE_LOAD, spark, raw, run_days, target)
    USAGE_LOAD.backfill(raw, table, period)
    return table.read()


def billing_late_reload(
    spark: SparkSession,
    source: RawSource,
    *,
    landed_from: date = LATE_FROM,
    run_days: Sequence[date] = RUN_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Run `billing_ingest`, reload the dates corrected since `landed_from`, and return the table.

    Corrections and reversals arrive weeks after their usage date and change that date's rates.
    """
    raw = open_raw(spark, source)
    table = _run_loads(BILLING_LOAD, spark, raw, run_days, target)
    BILLING_LOAD.reload_late(raw, table, landed_from)
    return table.read()


def load_audit(
    spark: SparkSession,
    source: RawSource,
    *,
    run_days: Sequence[date] = RUN_DAYS,
    target: str | None = None,
) -> DataFrame:
    """Run the three fact loads, then reconcile each stored date with all of its landed records.

    The comparison uses the charged amounts. A date with a `missing_amount` needs to be reloaded.
    """
    raw = open_raw(spark, source)
    return union_by_name(
        load.audit(raw, _run_loads(load, spark, raw, run_days, target))
        for load in FACT_LOADS.values()
    )


def _run_loads(
    load: FactLoad,
    spark: SparkSession,
    source: RawSource,
    run_days: Sequence[date],
    target: str | None,
) -> DatePartitionedTable:
    table = open_warehouse(spark, target).facts[load.table]
    load.catch_up(open_raw(spark, source), table, run_days)
    return table
