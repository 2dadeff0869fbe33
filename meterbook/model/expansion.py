"""Enrich facts with dimension attributes. By default, unmatched rows are kept with nulls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.keys import name_key
from meterbook.model.star import WORKSPACE_CAPACITY_KEY, CostModel
from meterbook.operators.joins import attach, attach_salted


def with_meter(
    model: CostModel, df: DataFrame, how: str = "left", mapping: DataFrame | None = None
) -> DataFrame:
    """Add `operation_key` and `meter_key` to rows that have an `operation_name`.

    Pass `mapping` to join only the required subset of the model's mapping, if it is known.
    """
    mapping = model.mapping if mapping is None else mapping
    keyed_df = df.withColumn("operation_key", name_key("operation_name"))
    return attach_salted(
        keyed_df, mapping, ["operation_key"], how, model.hot_operations
    )


def with_workspace_and_capacity(model: CostModel, df: DataFrame) -> DataFrame:
    """Add the attributes of each row's workspace and of that workspace's capacity.

    The workspace dimension has only current assignments, so rows that predate a move get nulls.
    """
    return attach(df, model.placements, WORKSPACE_CAPACITY_KEY)


def with_recorded_capacity(
    model: CostModel, df: DataFrame, how: str = "left"
) -> DataFrame:
    """Look up `capacity_name` by the row's own `capacity_id`, ignoring the workspace dimension."""
    capacity_names = model.named_capacities.select("capacity_id", "capacity_name")
    return attach(df, capacity_names, ["capacity_id"], how)


def with_listed_flag(model: CostModel, df: DataFrame) -> DataFrame:
    """Add `listed`: whether the row's workspace-capacity pair is in the workspace dimension."""
    listed_workspaces = model.workspaces.select(
        *WORKSPACE_CAPACITY_KEY, F.lit(True).alias("listed")
    )
    return attach(df, listed_workspaces, WORKSPACE_CAPACITY_KEY).fillna(
        {"listed": False}
    )


def with_known_meter(model: CostModel, billing: DataFrame) -> DataFrame:
    """Keep the original key as `billed_meter_key`; `meter_key` is null for unmapped meters."""
    meter_lookup = model.meters.withColumn("billed_meter_key", F.col("meter_key"))
    renamed_billing = billing.withColumnRenamed("meter_key", "billed_meter_key")
    return attach(renamed_billing, meter_lookup, ["billed_meter_key"])


def with_billed_capacity(
    billing: DataFrame, capacities: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `capacities` to billing on resource name. `capacities` must have one row per name."""
    capacity_lookup = capacities.withColumn("resource_name", F.col("capacity_name"))
    return attach(billing, capacity_lookup, ["resource_name"], how)
