"""Reports on allocated compute and storage cost across the main dimensions."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.amounts import net_sum, sum_columns, totals
from meterbook.functions.dates import month_start
from meterbook.model.expansion import with_meter, with_workspace_and_capacity
from meterbook.model.facts import CONSUMPTION_KINDS, STORAGE, USAGE, ConsumptionKind
from meterbook.model.measures import Filter, evaluate
from meterbook.model.pricing import (
    COST_COLUMNS,
    GRAIN,
    reconcile_billing_with_costs,
    compute_calendar_rates,
    select_charges,
    is_pooled,
    compute_known_rates,
    aggregate_metered_quantities,
    compute_pooled_rates,
    apply_rates,
    priced,
    compute_priced_totals,
    total_cost,
)
from meterbook.model.star import (
    WORKSPACE_CAPACITY_KEY,
    CostModel,
    LandedSource,
    Source,
    open_landed,
    open_model,
)
from meterbook.operators.joins import attach, attach_salted, union_by_name
from meterbook.operators.merge import aggregate_min_by_key
from meterbook.periods import Period
from meterbook.scratch import materialize
from meterbook.sources.exports import get_cost_centers

FILTERED_PERIOD = Period(date(2025, 2, 1), date(2025, 3, 31))

PIVOT_MEASURES = (
    "compute_cost",
    "recorded_compute_cost",
    "storage_cost",
    "billed_cost",
)
PIVOT_FIELDS = (
    "capacities.region_name",
    "workspaces.provision_state",
    "calendar.month_start",
)
PIVOT_FILTERS = {"calendar.calendar_month": (1, 2, 3)}


def rate_by_grain(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unit rate per calendar day, capacity name and mapped meter.

    Storage is priced at `max_rate`, the maximum billed rate, and compute at `rounded_rate`.
    """
    return compute_known_rates(open_model(spark, source)).select(
        *GRAIN, "max_rate", "rounded_rate"
    )


def item_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return compute cost (CU hours times the daily rate) per day, capacity, meter and operation.

    Usage without a listed workspace, a meter or a rate is excluded, and is reported by
    `unpriced_usage` instead.
    """
    costs = compute_priced_totals(
        open_model(spark, source), [USAGE], by=["operation_key"]
    )
    return select_charges(costs, USAGE, *GRAIN, "operation_key")


def storage_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return storage cost (GB-months times the daily rate) per day, capacity, workspace and meter."""
    costs = compute_priced_totals(
        open_model(spark, source), [STORAGE], by=["workspace_id"]
    )
    return select_charges(
        costs, STORAGE, "usage_date", "capacity_name", "workspace_id", "meter_key"
    )


def item_cost_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return compute cost per day, capacity, item name and operation name. Sums to `item_cost`."""
    name_columns = ["item_name", "operation_name"]
    costs = compute_priced_totals(open_model(spark, source), [USAGE], by=name_columns)
    return select_charges(costs, USAGE, "usage_date", "capacity_name", *name_columns)


def item_cost_with_unknown(spark: SparkSession, source: Source) -> DataFrame:
    """Return `item_cost` as a BI tool shows it, with unmatched keys joined on a null unknown member.

    Unmapped usage is priced once per billed meter that has no mapping, and all dates outside the
    calendar are treated as one. This overstates cost: use it to explain a BI tool's totals, not
    for chargeback.
    """
    costs = _compute_pooled_costs(open_model(spark, source), USAGE, by="operation_key")
    meter_columns = ["meter_key", "billed_meter_key"]
    return select_charges(
        costs, USAGE, "calendar_date", "capacity_name", *meter_columns, "operation_key"
    )


def storage_cost_with_unknown(spark: SparkSession, source: Source) -> DataFrame:
    """Return `storage_cost` with unmatched dates, capacities and meters pooled and joined as null."""
    costs = _compute_pooled_costs(open_model(spark, source), STORAGE, by="workspace_id")
    return select_charges(
        costs, STORAGE, "calendar_date", "capacity_name", "workspace_id", "meter_key"
    )


def cost_by_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Return allocated and billed cost per capacity name. This is the main report."""
    model = open_model(spark, source)
    amount_columns = ["cu_hours", *COST_COLUMNS, "billed_cost"]
    capacity_totals = (
        reconcile_billing_with_costs(model)
        .groupBy("capacity_name")
        .agg(*sum_columns(*amount_columns))
    )
    report = model.capacity_names.join(capacity_totals, "capacity_name", "left").fillna(
        0.0, amount_columns
    )
    return report.select(
        "capacity_name",
        "cu_hours",
        *COST_COLUMNS,
        total_cost().alias("total_cost"),
        "billed_cost",
    )


def cost_by_capacity_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly compute and storage cost per capacity."""
    return (
        compute_priced_totals(open_model(spark, source), CONSUMPTION_KINDS)
        .groupBy("capacity_name", month_start())
        .agg(*totals(*COST_COLUMNS))
        .withColumn("total_cost", total_cost())
    )


def cost_by_meter_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly compute and storage cost by the display names of meters and mapped operations.

    Each key has one canonical name, so alternative spellings neither split nor duplicate a cost.
    """
    model = open_model(spark, source)
    monthly_df = (
        compute_priced_totals(model, CONSUMPTION_KINDS, by=["operation_key"])
        .groupBy("operation_key", month_start())
        .agg(*totals(*COST_COLUMNS))
    )
    return attach(monthly_df, model.named_mapping, ["operation_key"]).select(
        "billing_meter",
        "operation_name",
        "month_start",
        *COST_COLUMNS,
        total_cost().alias("total_cost"),
    )


def cost_by_cost_center(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Return monthly cost per cost center, using the tags in the latest workspace export.

    A workspace with several tags uses the one that sorts first. Untagged workspaces are grouped
    under null, so the rows sum to the total allocated cost.
    """
    model = open_landed(spark, source)
    tags = aggregate_min_by_key(
        get_cost_centers(model.raw["snapshot_rows"]), ["workspace_id"]
    )
    monthly_df = (
        priced(model, CONSUMPTION_KINDS)
        .groupBy("workspace_id", month_start())
        .agg(*sum_columns(*COST_COLUMNS))
    )
    return (
        attach(monthly_df, tags, ["workspace_id"])
        .groupBy("cost_center", "month_start")
        .agg(F.count("*").alias("workspace_count"), *totals(*COST_COLUMNS))
        .withColumn("total_cost", total_cost())
    )


def cost_by_attribute(spark: SparkSession, source: Source) -> DataFrame:
    """Break down compute cost by seven attributes in one pass, with each value's share of the total."""
    attributes = {
        "meter": F.col("meter_key"),
        "operation": F.col("operation_key"),
        "item": F.col("item_name"),
        "item_kind": F.col("item_kind"),
        "region": F.col("region_name"),
        "sku": F.col("sku"),
        "month": F.substring_index(F.col("usage_date").cast("string"), "-", 2),
    }
    amount_columns = ["cu_hours", "compute_cost"]
    attribute_costs = materialize(
        priced(open_model(spark, source), [USAGE], USAGE.details)
        .withColumns(attributes)
        .unpivot(amount_columns, list(attributes), "attribute_name", "attribute_value")
        .groupBy("attribute_name", "attribute_value")
        .agg(F.sum("cu_hours").alias("cu_hours"), net_sum("compute_cost").alias("cost"))
    )
    grand_total = (
        attribute_costs.filter(F.col("attribute_name") == "month")
        .agg(net_sum("cost"))
        .scalar()
    )
    return attribute_costs.withColumn("share", F.try_divide("cost", grand_total))


def cost_filtered(
    spark: SparkSession,
    source: Source,
    *,
    region: str = "North Vale",
    period: Period = FILTERED_PERIOD,
    provision_state: str = "Active",
) -> DataFrame:
    """Return compute and storage cost per capacity and meter for a region, period and workspace state.

    The filters only select rows and never change how a row is priced.
    """
    model = open_model(spark, source).within(period)
    return (
        compute_priced_totals(
            model, CONSUMPTION_KINDS, by=["region_name", "provision_state"]
        )
        .filter(
            (F.col("region_name") == region)
            & (F.col("provision_state") == provision_state)
        )
        .groupBy("capacity_name", "meter_key")
        .agg(*totals(*COST_COLUMNS))
    )


def cost_rollup_region_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up allocated cost to capacity (`rollup_level` 0), region (1) and grand total (2)."""
    costs = compute_priced_totals(
        open_model(spark, source), CONSUMPTION_KINDS, by=["region_name"]
    )
    # A rollup of empty input returns no rows, so add a placeholder to guarantee a grand total.
    placeholder_df = spark.range(1).select()
    return (
        union_by_name([costs, placeholder_df])
        .rollup("region_name", "capacity_name")
        .agg(
            F.bit_count(F.grouping_id()).alias("rollup_level"),
            F.count("usage_date").alias("priced_rows"),
            *totals(*COST_COLUMNS),
        )
        .filter((F.col("priced_rows") > 0) | (F.col("rollup_level") == 2))
        .select("rollup_level", "region_name", "capacity_name", *COST_COLUMNS)
        .withColumn("total_cost", total_cost())
    )


def cost_by_meter_sub_category(spark: SparkSession, source: Source) -> DataFrame:
    """Price each capacity's monthly compute usage at the rates of each billing sub-category.

    Usage has no sub-category, so it is counted in full under every sub-category that has a rate
    for it, and the rows do not sum to `item_cost`.
    """
    model = open_model(spark, source)
    rates = compute_calendar_rates(model, by=["meter_sub_category"])
    return (
        apply_rates(aggregate_metered_quantities(model, [USAGE]), rates, [USAGE])
        .groupBy("meter_sub_category", "capacity_name", month_start())
        .agg(F.sum("cu_hours").alias("cu_hours"), F.sum("compute_cost").alias("cost"))
    )


def measure_in_any_context(
    spark: SparkSession,
    source: Source,
    *,
    measures: Sequence[str] = PIVOT_MEASURES,
    by: Sequence[str] = PIVOT_FIELDS,
    filters: Mapping[str, Filter] | None = PIVOT_FILTERS,
) -> DataFrame:
    """Evaluate measures for any grouping and filters. See `meterbook.model.measures` for the rules.

    Defaults to the first quarter by region, workspace state and month. The state filter propagates
    in reverse through capacities to the bill. `recorded_compute_cost` uses the capacity on the
    usage row, so it also includes moved workspaces, under a null state.
    """
    return evaluate(open_model(spark, source), measures, by, filters)


def _compute_pooled_costs(
    model: CostModel, kind: ConsumptionKind, by: str
) -> DataFrame:
    """Join quantities to rates with null-safe equality, pooling unknown dimension keys as null."""
    daily_df = (
        model.consumption(kind)
        .filter(F.col(kind.charged_amount).isNotNull())
        .withColumn("usage_date", model.calendar.day_or_null())
        .groupBy("usage_date", *WORKSPACE_CAPACITY_KEY, "operation_name")
        .agg(*sum_columns(kind.charged_amount))
    )
    daily_df = with_workspace_and_capacity(model, with_meter(model, daily_df))
    quantities = daily_df.groupBy(*GRAIN, by).agg(kind.total_quantity())
    rates = compute_pooled_rates(model, model.billing(), kind)
    joined_df = attach_salted(
        quantities, rates, GRAIN, "inner", hot=is_pooled(*GRAIN[:2])
    )
    return joined_df.withColumnRenamed("usage_date", "calendar_date")
