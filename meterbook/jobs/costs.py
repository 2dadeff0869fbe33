"""Persisted outputs of the cost model: the item cost table and the monthly statements."""

from collections import ChainMap
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.amounts import totals
from meterbook.functions.dates import date_number, is_in_dates, month_start
from meterbook.model.facts import CONSUMPTION_KINDS, USAGE
from meterbook.model.pricing import GRAIN, priced, total_cost
from meterbook.model.star import (
    CostModel,
    LandedModel,
    LandedSource,
    Source,
    open_landed,
    open_model,
)
from meterbook.operators.joins import union_by_name
from meterbook.operators.ordering import get_previous_month_value
from meterbook.periods import Period
from meterbook.plans.costs import item_cost
from meterbook.scratch import materialize
from meterbook.sources.landing import filter_landed_by, filter_landed_since
from meterbook.sources.tables import (
    DatePartitionedTable,
    SnapshotTable,
    collect_distinct_dates,
)
from meterbook.sources.warehouse import resolve_target_folder

UPDATE_DAY = date(2025, 3, 1)
CLOSING_DAY = date(2025, 4, 2)

# A difference below half a cent would not show on a statement.
_MIN_ADJUSTMENT = 0.005

_ITEM_COST_COLUMNS = """
    usage_date date, capacity_name string, meter_key string, operation_key string,
    cu_hours double, rate double, cost double"""
_STATEMENT_COLUMNS = """
    workspace_id string, month_start date, cu_hours double, compute_cost double, gb_months double,
    storage_cost double, total_cost double, previous_total double"""


def item_cost_table(spark: SparkSession, folder: str) -> DatePartitionedTable:
    """Return the `item_cost` table under `folder`."""
    return DatePartitionedTable(spark, f"{folder}/item_cost", _ITEM_COST_COLUMNS)


def statement_table(spark: SparkSession, folder: str) -> DatePartitionedTable:
    """Return the `statements` table under `folder`, partitioned by month."""
    return DatePartitionedTable(
        spark, f"{folder}/statements", _STATEMENT_COLUMNS, "month_start"
    )


def update_item_cost(
    model: LandedModel,
    table: DatePartitionedTable,
    landed_from: date | None = None,
    landed_through: date | None = None,
) -> list[date]:
    """Reprice and return the days for which usage or billing rows landed in the given date range.

    A late-arriving line can change or remove a day's rate, so each affected partition is fully
    recomputed and overwritten. No other day is read or written. None leaves a bound open.
    """
    landed_df = union_by_name(
        [model.consumption(USAGE, model.calendar), model.ledger(model.calendar)]
    )
    days = collect_distinct_dates(
        filter_landed_by(filter_landed_since(landed_df, landed_from), landed_through)
    )
    if not days:
        return days

    usage_df = model.consumption(USAGE).filter(is_in_dates(days))
    cost_lines_df = model.raw["cost_lines"].filter(
        F.col("usage_date").isin(list(map(date_number, days)))
    )
    facts = {
        "usage_records": filter_landed_by(usage_df, landed_through),
        "cost_lines": filter_landed_by(cost_lines_df, landed_through),
    }
    incremental_model = LandedModel(
        model.spark, ChainMap(facts, model.raw), Period.spanning(days)
    )
    table.replace_days(days, item_cost(model.spark, incremental_model))
    return days


def build_monthly_statements(model: CostModel) -> DataFrame:
    """Aggregate quantities and costs by workspace and month, adding the previous month's total."""
    return (
        priced(model, CONSUMPTION_KINDS)
        .groupBy("workspace_id", month_start())
        .agg(*totals("cu_hours", "compute_cost", "gb_months", "storage_cost"))
        .withColumn("total_cost", total_cost())
        .withColumn(
            "previous_total", get_previous_month_value("total_cost", ["workspace_id"])
        )
    )


def issue_statements(
    model: CostModel, table: DatePartitionedTable, month: date | None = None
) -> None:
    """Write statements for one month or the whole calendar, leaving other months unchanged."""
    period = model.calendar if month is None else Period.month_of(month)
    months = sorted({day.replace(day=1) for day in period.days()})
    period_with_lookback = Period(Period.month_of(period.day_before).first, period.last)
    statements_df = build_monthly_statements(model.within(period_with_lookback))
    table.replace_days(months, statements_df.filter(is_in_dates(months, "month_start")))
    issued_months = F.lit(sorted({*get_issued_months(table), *months})).cast(
        "array<date>"
    )
    _issued_months_table(table).overwrite(
        model.spark.range(0, 1, 1, 1).select(
            F.explode(issued_months).alias("month_start")
        )
    )


def get_issued_months(table: DatePartitionedTable) -> list[date]:
    """Return the months for which statements were issued, including months with no charges."""
    return sorted(
        {
            *table.days(),
            *collect_distinct_dates(_issued_months_table(table).read(), "month_start"),
        }
    )


def compute_adjustments(model: CostModel, table: DatePartitionedTable) -> DataFrame:
    """Compute the charges or credits that reconcile issued workspace statements with `model`.

    Late-arriving usage and billing corrections can change a month's cost after its statements are
    issued. A workspace with no statement in an issued month has an issued total of 0.
    """
    key_columns = ["workspace_id", "month_start"]
    months = get_issued_months(table)
    period = Period.spanning(
        [day for month in months for day in Period.month_of(month).days()]
    )
    current_df = priced(model.within(period), CONSUMPTION_KINDS).select(
        "workspace_id", month_start(), total_cost()
    )
    issued_df = table.read().select(*key_columns, "total_cost")
    return (
        union_by_name(
            [
                issued_df.toDF(*key_columns, "issued_total"),
                current_df.toDF(*key_columns, "current_total"),
            ]
        )
        .filter(is_in_dates(months, "month_start"))
        .groupBy(*key_columns)
        .agg(*totals("issued_total", "current_total"))
        .withColumn("adjustment", F.col("current_total") - F.col("issued_total"))
        .filter(F.abs("adjustment") >= _MIN_ADJUSTMENT)
    )


def item_cost_incremental(
    spark: SparkSession,
    source: LandedSource,
    *,
    update_from: date = UPDATE_DAY,
    target: str | None = None,
) -> DataFrame:
    """Write item cost as of the day before `update_from`, update it, and compare both versions.

    `old_cost` or `new_cost` is null when the row is missing from that version.
    """
    model = open_landed(spark, source)
    table = item_cost_table(spark, resolve_target_folder(spark, target))
    join_keys = [*GRAIN, "operation_key"]
    update_item_cost(model, table, landed_through=update_from - timedelta(days=1))
    old_cost_df = materialize(
        table.read().select(*join_keys, F.col("cost").alias("old_cost"))
    )
    update_item_cost(model, table, landed_from=update_from)
    return old_cost_df.join(
        table.read().select(*join_keys, F.col("cost").alias("new_cost")),
        join_keys,
        "full",
    )


def workspace_monthly_statement(
    spark: SparkSession,
    source: Source,
    *,
    month: date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Issue workspace chargeback statements for one or all months, and return the full table."""
    table = statement_table(spark, resolve_target_folder(spark, target))
    issue_statements(open_model(spark, source), table, month)
    return table.read()


def statement_adjustments(
    spark: SparkSession,
    source: LandedSource,
    *,
    closed_on: date = CLOSING_DAY,
    target: str | None = None,
) -> DataFrame:
    """Issue statements as of `closed_on` for all earlier months, and return their adjustments."""
    model = open_landed(spark, source)
    closed_period = Period(model.calendar.first, Period.month_of(closed_on).day_before)
    table = statement_table(spark, resolve_target_folder(spark, target))
    issue_statements(model.as_of(closed_on).within(closed_period), table)
    return compute_adjustments(model, table)


def _issued_months_table(statements: DatePartitionedTable) -> SnapshotTable:
    return SnapshotTable(
        statements.spark, f"{statements.path}_issued", "month_start date"
    )
