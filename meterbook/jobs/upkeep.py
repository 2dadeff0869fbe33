"""Run the full warehouse maintenance cycle, summarizing the registered tables after each step."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.jobs.facts import (
    BACKFILL_PERIOD,
    BILLING_LOAD,
    LATE_FROM,
    RUN_DAYS,
    USAGE_LOAD,
)
from meterbook.jobs.refresh import summarize_table, refresh_warehouse
from meterbook.model.facts import CONSUMPTION_KINDS
from meterbook.model.pricing import compute_priced_totals
from meterbook.model.star import WarehouseModel
from meterbook.operators.joins import union_by_name
from meterbook.periods import Period
from meterbook.scratch import materialize
from meterbook.sources.landing import RawSource, open_raw
from meterbook.sources.warehouse import (
    Warehouse,
    open_warehouse,
    generate_trial_schema_name,
)


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Summarize all eight tables, including the `allocated_cost` of usage and storage."""
    costs = compute_priced_totals(WarehouseModel(warehouse), CONSUMPTION_KINDS).agg(
        *(F.sum(kind.cost).alias(kind.fact) for kind in CONSUMPTION_KINDS)
    )
    costs_by_table = costs.unpivot([], costs.columns, "table_name", "allocated_cost")
    summaries = union_by_name(
        summarize_table(name, warehouse.read(name)) for name in warehouse.tables
    )
    return summaries.join(costs_by_table, "table_name", "left")


def warehouse_upkeep(
    spark: SparkSession,
    source: RawSource,
    *,
    run_days: Sequence[date] = tuple(sorted(set(RUN_DAYS))),
    backfill_period: Period = BACKFILL_PERIOD,
    landed_from: date = LATE_FROM,
    schema: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Refresh on each run day, backfill usage, then reload billing dates with late corrections.

    After each step, all eight tables are summarized as read through `schema.table`. If no schema
    is given, a new one is generated for a trial run.
    """
    schema = schema or generate_trial_schema_name()
    raw = open_raw(spark, source)
    warehouse = open_warehouse(spark, target)
    steps = [
        *(
            partial(refresh_warehouse, raw, warehouse, [day], schema, as_of=day)
            for day in run_days
        ),
        partial(USAGE_LOAD.backfill, raw, warehouse.facts["usage"], backfill_period),
        partial(BILLING_LOAD.reload_late, raw, warehouse.facts["billing"], landed_from),
    ]
    warehouse.register(schema)
    summaries = []
    for step_number, step in enumerate(steps, 1):
        step()
        summary = summarize_warehouse(warehouse).select(
            F.lit(step_number).alias("step_no"), "*"
        )
        summaries.append(materialize(summary))
    return union_by_name(summaries)
