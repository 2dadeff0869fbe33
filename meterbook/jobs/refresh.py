"""Scheduled warehouse refresh jobs.

There is no checkpoint outside the tables: each fact resumes from its own watermark and each
dimension is fully overwritten, so the next run completes the work of an interrupted one.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.jobs.dimensions import (
    build_calendar,
    replace_capacities,
    replace_workspaces,
)
from meterbook.jobs.facts import FACT_LOADS, RUN_DAYS, STORAGE_LOAD, USAGE_LOAD
from meterbook.jobs.mapping import build_mapping_and_meters
from meterbook.operators.joins import union_by_name
from meterbook.operators.merge import find_duplicate_keys
from meterbook.periods import DEFAULT_CALENDAR, Period
from meterbook.plans.costs import cost_by_capacity_month
from meterbook.scratch import materialize
from meterbook.sources.landing import RawSource, RawTables, open_raw
from meterbook.sources.tables import SnapshotTable
from meterbook.sources.warehouse import (
    Warehouse,
    open_warehouse,
    generate_trial_schema_name,
)

log = logging.getLogger(__name__)

_METRIC_STEPS = {
    "capacities": replace_capacities,
    "workspaces": replace_workspaces,
    "usage": USAGE_LOAD.run,
    "storage": STORAGE_LOAD.run,
}
METRIC_TABLES = tuple(_METRIC_STEPS)

# Tables to refresh on each run day. The second run stops before loading storage.
METRIC_RUNS = {
    date(2025, 1, 20): METRIC_TABLES,
    date(2025, 3, 1): ("capacities", "workspaces", "usage"),
    date(2025, 3, 10): METRIC_TABLES,
    date(2025, 4, 30): METRIC_TABLES,
}

# Join keys on the "one" side of the model's many-to-one relationships.
_DIMENSION_KEYS = (
    ("capacities", "capacity_id"),
    ("capacities", "capacity_name"),
    ("workspaces", "capacity_workspace_key"),
    ("calendar", "calendar_date"),
    ("mapping", "operation_key"),
    ("meters", "meter_key"),
)
_DUPLICATE_COLUMNS = (
    "key_name string, key_value string, row_count bigint, variant_count bigint"
)


def refresh_metrics(
    raw: RawTables,
    warehouse: Warehouse,
    run_day: date,
    tables: Sequence[str] = METRIC_TABLES,
) -> None:
    """Refresh `tables` in order as of `run_day` (default: capacities, workspaces, usage, storage)."""
    for name in tables:
        _METRIC_STEPS[name](raw, warehouse.tables[name], run_day)


def summarize_table(name: str, df: DataFrame) -> DataFrame:
    """Return one row with the table's `row_count`, plus `last_date` and total `amount` for facts."""
    agg_exprs = [F.lit(name).alias("table_name"), F.count("*").alias("row_count")]
    if name in FACT_LOADS:
        agg_exprs.append(F.max("usage_date").alias("last_date"))
        agg_exprs.append(F.sum(FACT_LOADS[name].amount).alias("amount"))
    return df.agg(*agg_exprs)


def summarize_metric_tables(warehouse: Warehouse) -> DataFrame:
    """Summarize the current capacities, workspaces, usage and storage tables."""
    return union_by_name(
        summarize_table(name, warehouse.read(name)) for name in METRIC_TABLES
    )


def refresh_warehouse(
    raw: RawTables,
    warehouse: Warehouse,
    run_days: Sequence[date],
    schema: str,
    calendar: Period = DEFAULT_CALENDAR,
    as_of: date | None = None,
) -> None:
    """Load and validate all eight tables, and register them as `schema.table`.

    The meters depend on the mapping; all other loads are independent and run concurrently.
    Dimensions use the latest exports and pages, or those available by `as_of` if it is given.
    """
    if run_days and max(run_days) > calendar.last:
        log.warning(
            "the calendar ends on %s, and later days get no cost", calendar.last
        )
    loads = [
        partial(load.catch_up, raw, warehouse.facts[name], run_days)
        for name, load in FACT_LOADS.items()
    ]
    loads += [
        partial(build_mapping_and_meters, raw, warehouse, as_of),
        partial(replace_capacities, raw, warehouse.dimensions["capacities"], as_of),
        partial(replace_workspaces, raw, warehouse.dimensions["workspaces"], as_of),
        partial(build_calendar, warehouse, calendar),
    ]
    _run_concurrently(warehouse.spark, loads)
    warehouse.check_columns()
    warehouse.register(schema)
    report_duplicate_keys(warehouse)


def report_duplicate_keys(warehouse: Warehouse) -> DataFrame:
    """Write and return a report of duplicate dimension keys. The model counts each key once."""
    path = f"{warehouse.folder}/duplicate_keys"
    report = SnapshotTable(warehouse.spark, path, _DUPLICATE_COLUMNS)
    report.overwrite(
        union_by_name(
            find_duplicate_keys(warehouse.read(table), key)
            for table, key in _DIMENSION_KEYS
        )
    )
    duplicates = report.read()
    if count := duplicates.count():
        log.warning(
            "%d dimension keys occur more than once; see %s", count, report.path
        )
    return duplicates


def metrics_refresh(
    spark: SparkSession,
    source: RawSource,
    *,
    runs: Mapping[date, Sequence[str]] = METRIC_RUNS,
    target: str | None = None,
) -> DataFrame:
    """Refresh the given tables on each run day, and summarize all four metric tables after each run."""
    raw = open_raw(spark, source)
    warehouse = open_warehouse(spark, target)
    summaries = []
    for run_day, tables in runs.items():
        refresh_metrics(raw, warehouse, run_day, tables)
        summary = materialize(summarize_metric_tables(warehouse))
        summaries.append(summary.select(F.lit(run_day).alias("run_date"), "*"))
    return union_by_name(summaries)


def chargeback_refresh(
    spark: SparkSession,
    source: RawSource,
    *,
    run_days: Sequence[date] = RUN_DAYS,
    schema: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Run the full pipeline: refresh the warehouse, then return costs by capacity and month."""
    warehouse = open_warehouse(spark, target)
    refresh_warehouse(
        open_raw(spark, source),
        warehouse,
        run_days,
        schema or generate_trial_schema_name(),
    )
    return cost_by_capacity_month(spark, warehouse)


def _run_concurrently(spark: SparkSession, steps: Sequence[Callable[[], None]]) -> None:
    """Submit steps to Spark concurrently. Wait for all of them before raising the first failure."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(with_session(step)) for step in steps]
    for future in futures:
        future.result()
