"""Full refresh of the capacity, workspace and calendar dimension tables."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.model.calendar import calendar_rows
from meterbook.periods import Period
from meterbook.sources.exports import (
    CAPACITIES,
    WORKSPACE_STRING_COLUMNS,
    WORKSPACES,
    capacity_rows,
    filter_exports,
    get_latest_timestamp,
    get_export_records,
    workspace_rows,
)
from meterbook.sources.landing import RawSource, RawTables, open_raw
from meterbook.sources.tables import SchemaMode, SnapshotTable
from meterbook.sources.warehouse import Warehouse, open_warehouse

log = logging.getLogger(__name__)


def replace_capacities(
    raw: RawTables, table: SnapshotTable, as_of: date | None = None
) -> None:
    """Overwrite the capacity table with the latest export, keeping its schema fixed."""
    exports = filter_exports(raw["snapshot_rows"], CAPACITIES, as_of)
    _overwrite_with_latest_export(table, exports, capacity_rows, SchemaMode.KEEP)


def replace_workspaces(
    raw: RawTables, table: SnapshotTable, as_of: date | None = None
) -> None:
    """Overwrite the workspace table with the latest export, adding or dropping optional columns."""
    exports = filter_exports(raw["snapshot_rows"], WORKSPACES, as_of)
    _overwrite_with_latest_export(table, exports, workspace_rows, SchemaMode.REPLACE)


def build_calendar(warehouse: Warehouse, calendar: Period) -> None:
    """Write the calendar of billable days. Facts outside it are retained but not priced."""
    if calendar.day_count == 0:
        raise ValueError(f"the calendar {calendar} has no days")
    warehouse.dimensions["calendar"].overwrite(calendar_rows(warehouse.spark, calendar))


def capacity_snapshot(
    spark: SparkSession, source: RawSource, *, target: str | None = None
) -> DataFrame:
    """Parse the latest export into typed columns, overwrite the capacity table, and return it."""
    table = open_warehouse(spark, target).dimensions["capacities"]
    replace_capacities(open_raw(spark, source), table)
    return table.read()


def workspace_snapshot(
    spark: SparkSession, source: RawSource, *, target: str | None = None
) -> DataFrame:
    """Overwrite the workspace table with the latest export, and return its chargeback columns.

    `cost_center` is null if the export does not include it.
    """
    table = open_warehouse(spark, target).dimensions["workspaces"]
    replace_workspaces(open_raw(spark, source), table)
    workspaces_df = table.read()
    if "cost_center" not in workspaces_df.columns:
        workspaces_df = workspaces_df.withColumn(
            "cost_center", F.lit(None).cast("string")
        )
    return workspaces_df.select(
        *WORKSPACE_STRING_COLUMNS, "cost_center", "capacity_workspace_key"
    )


def _overwrite_with_latest_export(
    table: SnapshotTable,
    exports: DataFrame,
    parse_records: Callable[[DataFrame], DataFrame],
    schema_mode: SchemaMode,
) -> None:
    """Overwrite `table` with the latest export.

    If no export has landed, an existing table is left unchanged, because an empty dimension would
    leave everything unpriced.
    """
    latest_timestamp = get_latest_timestamp(exports)
    if latest_timestamp is None and table.exists():
        log.warning("no export has landed, so %s stays as it is", table.path)
        return
    table.overwrite(
        parse_records(get_export_records(exports, latest_timestamp)), schema_mode
    )
