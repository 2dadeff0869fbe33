"""Parse full capacity and workspace exports, which hold qualified headers and untyped cells."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.cells import as_time, as_whole_number, get_cell_by_name
from meterbook.functions.dates import timestamp_ntz_literal
from meterbook.functions.keys import capacity_workspace_key, dimension_name
from meterbook.sources.columns import normalize_column_names

CAPACITIES = "Capacities"
WORKSPACES = "Workspaces"

# Mappings from target column name to source column name in the export.
_CAPACITY_STRING_COLUMNS = {
    "capacity_id": "capacityId",
    "capacity_name": "CapacityName",
    "region_name": "region",
    "sku": "sku",
    "capacity_plan": "capacityPlan",
}
_CAPACITY_NUMERIC_COLUMNS = {
    "capacity_state": "state",
    "capacity_source": "source",
    "capacity_mode": "mode",
    "number_of_vcores": "capacityNumberOfVCores",
    "memory_in_gb": "capacityMemoryInGB",
}
WORKSPACE_STRING_COLUMNS = {
    "workspace_id": "WorkspaceId",
    "workspace_key": "WorkspaceKey",
    "workspace_name": "WorkspaceName",
    "capacity_id": "PremiumCapacityId",
    "provision_state": "WorkspaceProvisionState",
}
_OPTIONAL_WORKSPACE_STRING_COLUMNS = {"cost_center": "CostCenter"}


def filter_exports(
    snapshot_df: DataFrame, entity: str, as_of: date | None = None
) -> DataFrame:
    """Return the rows of an entity's exports taken on or before `as_of`, if given."""
    entity_df = snapshot_df.filter(F.col("entity") == entity)
    return (
        entity_df
        if as_of is None
        else entity_df.filter(F.col("taken_at").cast("date") <= as_of)
    )


def get_latest_timestamp(
    df: DataFrame, timestamp_column: Column | str = "taken_at"
) -> datetime | None:
    """Return the maximum timestamp in `df`, or None if there is none."""
    return df.agg(F.max(timestamp_column)).first()[0]


def records(exports_df: DataFrame) -> DataFrame:
    """Keep rows with exactly one cell per header and add the unqualified headers as `names`."""
    valid_df = exports_df.filter(F.size("headers") == F.size("cells"))
    return valid_df.withColumn("names", F.transform("headers", dimension_name))


def get_export_records(exports_df: DataFrame, taken_at: datetime | None) -> DataFrame:
    """Return the `records` of the export with the given `taken_at` timestamp."""
    return records(
        exports_df.filter(F.col("taken_at") == timestamp_ntz_literal(taken_at))
    )


def build_string_columns(column_mapping: Mapping[str, str]) -> list[Column]:
    """Build one column of raw cell values per entry in a target-to-source name mapping."""
    return [
        get_cell_by_name(source).alias(target)
        for target, source in column_mapping.items()
    ]


def capacity_rows(export: DataFrame) -> DataFrame:
    """Convert export records to the fixed, typed schema of the capacity table."""
    return export.select(
        *build_string_columns(_CAPACITY_STRING_COLUMNS),
        *[
            as_whole_number(get_cell_by_name(source)).alias(target)
            for target, source in _CAPACITY_NUMERIC_COLUMNS.items()
        ],
        get_cell_by_name("addonId").alias("addon_id"),
        as_time(get_cell_by_name("creationDate")).alias("creation_date"),
        get_cell_by_name("Owners").alias("owners"),
    )


def workspace_rows(export: DataFrame) -> DataFrame:
    """Return workspace records with the model's required columns and any extra export columns."""
    headers_df = export.select(F.explode("headers").alias("header")).distinct().dropna()
    source_names = {
        name for (name,) in headers_df.select(dimension_name("header")).collect()
    }
    known_columns = WORKSPACE_STRING_COLUMNS | _OPTIONAL_WORKSPACE_STRING_COLUMNS
    extra_columns = normalize_column_names(
        sorted(source_names - set(known_columns.values())),
        [*known_columns, "capacity_workspace_key"],
    )
    column_mapping = WORKSPACE_STRING_COLUMNS | {
        target: source
        for target, source in known_columns.items()
        if source in source_names
    }
    column_mapping |= {target: source for source, target in extra_columns.items()}
    workspaces_df = export.select(*build_string_columns(column_mapping))
    return workspaces_df.withColumn("capacity_workspace_key", capacity_workspace_key())


def get_cost_centers(snapshot_df: DataFrame) -> DataFrame:
    """Return `workspace_id` and `cost_center` for each record in the latest workspace export."""
    exports_df = filter_exports(snapshot_df, WORKSPACES)
    string_columns = build_string_columns(
        WORKSPACE_STRING_COLUMNS | _OPTIONAL_WORKSPACE_STRING_COLUMNS
    )
    latest_df = get_export_records(exports_df, get_latest_timestamp(exports_df))
    return latest_df.select(*string_columns).select("workspace_id", "cost_center")
