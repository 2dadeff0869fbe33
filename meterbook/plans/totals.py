"""Denormalized facts and their totals by dimension. No fact row is dropped or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.amounts import sum_columns, totals
from meterbook.functions.dates import month_start
from meterbook.model.calendar import calendar_columns, calendar_rows
from meterbook.model.expansion import (
    with_billed_capacity,
    with_known_meter,
    with_listed_flag,
    with_meter,
)
from meterbook.model.facts import (
    BILLING_AMOUNTS,
    BILLING_KEY,
    CONSUMPTION_KINDS,
    STORAGE,
    USAGE,
    ConsumptionKind,
    aggregate_daily_consumption,
)
from meterbook.model.star import (
    WORKSPACE_CAPACITY_KEY,
    CostModel,
    LandedSource,
    Source,
    open_landed,
    open_model,
)
from meterbook.operators.joins import (
    attach,
    attach_salted,
    build_hot_key_condition,
    union_by_name,
)

_CONSUMPTION_COLUMNS = (*USAGE.amounts, *STORAGE.amounts)


def usage_daily(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Aggregate all landed usage by day, item and operation, the grain of the usage table.

    Unlike that table, the result includes late and undated rows, so use it to reconcile a load.
    """
    return aggregate_daily_consumption(
        open_landed(spark, source).consumption(USAGE), USAGE
    )


def storage_daily(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Aggregate landed storage by day, workspace and operation, including late and undated rows."""
    return aggregate_daily_consumption(
        open_landed(spark, source).consumption(STORAGE), STORAGE
    )


def usage_expanded(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Enrich each usage record with its calendar day, listed workspace, capacity and meter."""
    return _denormalize_facts(open_landed(spark, source), USAGE, "item_name")


def storage_expanded(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Enrich each storage record with its calendar day, listed workspace, capacity and meter."""
    return _denormalize_facts(open_landed(spark, source), STORAGE, "workload_kind")


def billing_expanded(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each daily billing row with its calendar day, capacity and mapped meter."""
    model = open_model(spark, source)
    capacities = model.capacities_by_name.select(
        "capacity_id", "capacity_name", "region_name"
    )
    return with_billed_capacity(
        with_known_meter(model, model.billing()), capacities
    ).select(
        *BILLING_KEY,
        "pre_tax_cost",
        "rate",
        "billed_meter_key",
        model.calendar.day_or_null().alias("calendar_date"),
        *capacities.columns,
        "meter_key",
    )


def meter_month_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate usage, storage and billing by month and meter, grouping unmatched rows under null."""
    model = open_model(spark, source)
    month = month_start(model.calendar.day_or_null())
    consumption_totals = with_meter(
        model, _aggregate_consumption(model, month, "operation_name")
    )
    billing_totals = (
        model.ledger().groupBy(month, "meter_key").agg(*sum_columns(*BILLING_AMOUNTS))
    )
    return (
        union_by_name([consumption_totals, with_known_meter(model, billing_totals)])
        .groupBy("month_start", "meter_key")
        .agg(*sum_columns(*_CONSUMPTION_COLUMNS, *BILLING_AMOUNTS))
    )


def workspace_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate usage and storage by listed workspace, grouping unmatched rows under null."""
    model = open_model(spark, source)
    workspace_struct = F.struct(*WORKSPACE_CAPACITY_KEY, "workspace_name").alias(
        "listed"
    )
    workspace_lookup = model.workspaces.select(
        *WORKSPACE_CAPACITY_KEY, workspace_struct
    )
    return (
        attach(
            _aggregate_consumption(model, *WORKSPACE_CAPACITY_KEY),
            workspace_lookup,
            WORKSPACE_CAPACITY_KEY,
        )
        .groupBy("listed")
        .agg(*sum_columns(*_CONSUMPTION_COLUMNS))
        .select("listed.*", *_CONSUMPTION_COLUMNS)
    )


def capacity_path_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate usage and storage by capacity along two join paths.

    One path uses the capacity id on the fact row, and the other the current workspace list. They
    differ by the consumption of moved and deleted workspaces. Amounts that a path cannot match
    go to a null-key row, which is always present.
    """
    model = open_model(spark, source)
    capacities = model.capacities.select("capacity_id", "capacity_name")
    capacity_lookup = capacities.select("capacity_id", F.struct("*").alias("recorded"))
    consumption_totals = (
        with_listed_flag(model, _aggregate_consumption(model, *WORKSPACE_CAPACITY_KEY))
        .groupBy("capacity_id", "listed")
        .agg(F.sum("sum_cu").alias("cu"), F.sum("static_storage_in_gb").alias("gb"))
    )
    join_paths = ["recorded", "listed"]
    amount_exprs = {
        f"{join_path}_{unit}": F.when(F.col("route") == join_path, F.col(unit))
        for unit in ("cu", "gb")
        for join_path in join_paths
    }
    amounts_by_path = (
        attach(consumption_totals, capacity_lookup, ["capacity_id"])
        .withColumn("listed", F.when(F.col("listed"), F.col("recorded")))
        .unpivot(["cu", "gb"], join_paths, "route", "capacity")
        .withColumns(amount_exprs)
        .select("capacity.*", *amount_exprs)
    )
    null_row = spark.range(1).select()
    rows = union_by_name([amounts_by_path, capacities, null_row])
    return rows.groupBy(*capacities.columns).agg(*totals(*amount_exprs))


def capacity_totals_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return total capacities, cores, memory and listed workspaces per region and plan."""
    model = open_model(spark, source)
    group_cols = ["region_name", "capacity_plan"]
    capacity_totals = model.capacities.groupBy(*group_cols).agg(
        F.count("*").alias("capacity_count"),
        *sum_columns("number_of_vcores", "memory_in_gb"),
    )
    capacity_lookup = model.capacities.select("capacity_id", *group_cols)
    workspace_counts = (
        attach(
            model.workspaces.select(*WORKSPACE_CAPACITY_KEY),
            capacity_lookup,
            ["capacity_id"],
            "inner",
        )
        .groupBy(*group_cols)
        .agg(F.count_distinct("workspace_id").alias("workspace_count"))
    )
    return attach(capacity_totals, workspace_counts, group_cols).fillna(
        {"workspace_count": 0}
    )


def calendar_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return usage, storage and billing totals per calendar day, null where a fact has no data.

    Use this to spot gaps in a feed. Facts outside the calendar are grouped under a null date,
    which indicates that the calendar needs extending.
    """
    model = open_model(spark, source)
    calendar_attributes = calendar_columns(model.calendar)
    billing_totals = (
        model.ledger().groupBy("usage_date").agg(*sum_columns("pre_tax_cost"))
    )
    facts = union_by_name(
        [_aggregate_consumption(model, "usage_date"), billing_totals]
    ).withColumns(calendar_attributes)
    return (
        union_by_name([calendar_rows(spark, model.calendar), facts])
        .groupBy(*calendar_attributes)
        .agg(*sum_columns("sum_cu", "static_storage_in_gb", "pre_tax_cost"))
    )


def _denormalize_facts(
    model: CostModel, kind: ConsumptionKind, detail_col: str
) -> DataFrame:
    records = model.consumption(kind)
    # A unique row id lets salting spread even exact duplicates across partitions.
    rows = records.select(
        *WORKSPACE_CAPACITY_KEY,
        detail_col,
        "usage_ts",
        "usage_date",
        kind.charged_amount,
        "operation_name",
        F.monotonically_increasing_id().alias("place"),
    )
    rows = with_meter(model, rows)
    placements = model.with_placements_saved().placements
    rows = attach_salted(
        rows,
        placements,
        WORKSPACE_CAPACITY_KEY,
        hot=build_hot_key_condition(records, WORKSPACE_CAPACITY_KEY),
    )
    return rows.withColumns(calendar_columns(model.calendar)).select(
        *WORKSPACE_CAPACITY_KEY,
        detail_col,
        "usage_ts",
        kind.charged_amount,
        "operation_key",
        "calendar_date",
        "calendar_month",
        "listed_name",
        "provision_state",
        "capacity_name",
        "region_name",
        "sku",
        "meter_key",
    )


def _aggregate_consumption(model: CostModel, *by: Column | str) -> DataFrame:
    """Sum all usage and storage amounts over the `by` columns, including undated rows."""
    rows = union_by_name(model.consumption(kind) for kind in CONSUMPTION_KINDS)
    return rows.groupBy(*by).agg(*sum_columns(*_CONSUMPTION_COLUMNS))
