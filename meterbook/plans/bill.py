"""Reports on the provider's bill: totals, rate history and billing gaps."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.functions.amounts import zero_if_null, sum_columns
from meterbook.functions.dates import month_start
from meterbook.model.expansion import with_billed_capacity, with_recorded_capacity
from meterbook.model.facts import BILLING_AMOUNTS, USAGE
from meterbook.model.pricing import aggregate_capacity_bills, compute_known_rates
from meterbook.model.star import CostModel, Source, open_model
from meterbook.operators.joins import attach
from meterbook.operators.ordering import add_run_ids

FILTERED_OPERATIONS = ("scriptrun", "scripttimedrun", "cubequery", "depotwarmkeep")


def billing_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return the capacity ledger per day, resource and meter, with join keys and the unit rate."""
    return open_model(spark, source).billing()


def billed_cost_filtered(
    spark: SparkSession,
    source: Source,
    *,
    operation_keys: Collection[str] = FILTERED_OPERATIONS,
    provision_state: str = "Dormant",
) -> DataFrame:
    """Return the monthly bill, filtered by operation and workspace provision state.

    Billing data has no operations or workspaces, so the filters select the operations' meters and
    the capacities with a workspace in that state. Each matching billing row counts once, in full.
    """
    model = open_model(spark, source)
    meters = model.mapping.filter(F.col("operation_key").isin(list(operation_keys)))
    matching_placements = model.placements.filter(
        F.col("provision_state") == provision_state
    )
    capacity_names = matching_placements.select("capacity_name").dropna().distinct()
    monthly_df = _aggregate_monthly_bill(model, "resource_name", "meter_key")
    meter_bills = attach(monthly_df, meters, ["meter_key"], "left_semi")
    filtered_df = with_billed_capacity(meter_bills, capacity_names, "inner")
    return filtered_df.select(
        "capacity_name", "meter_key", "month_start", *BILLING_AMOUNTS
    )


def billed_cost_by_operation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full monthly bill of each operation's meter.

    The bill repeats for each of a meter's `sharing_operations`, so the rows are not additive.
    """
    model = open_model(spark, source)
    operation_counts = model.mapping.groupBy("meter_key").agg(
        F.count("*").alias("sharing_operations")
    )
    monthly_df = attach(
        _aggregate_monthly_bill(model, "meter_key"),
        operation_counts,
        ["meter_key"],
        "inner",
    )
    return attach(model.mapping, monthly_df, ["meter_key"], "inner").select(
        "operation_key",
        "month_start",
        "meter_key",
        *BILLING_AMOUNTS,
        "sharing_operations",
    )


def billed_cost_by_workspace(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full monthly bill of the capacities that each workspace is listed on.

    The bill repeats for each workspace on a capacity, so the rows are not additive.
    """
    model = open_model(spark, source)
    placements = model.placements.select(
        "workspace_id", F.col("capacity_name").alias("resource_name")
    )
    monthly_df = _aggregate_monthly_bill(model, "resource_name")
    return (
        attach(placements.dropna().distinct(), monthly_df, ["resource_name"], "inner")
        .groupBy("workspace_id", "month_start")
        .agg(*sum_columns(*BILLING_AMOUNTS))
    )


def billed_cost_month_to_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return each capacity's daily bill and running totals, from its first to its last billed day."""
    date_window = Window.partitionBy("capacity_name").orderBy("usage_date")
    month_window = Window.partitionBy("capacity_name", F.trunc("usage_date", "month"))

    # Fill date gaps: each billed day generates zero-cost rows up to the next billed day.
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("usage_date").over(date_window), 1), "usage_date"
    )
    gap_filled_df = (
        aggregate_capacity_bills(open_model(spark, source), "usage_date")
        .withColumn("unbilled_days", F.datediff(fill_end_date, "usage_date"))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "unbilled_days")))
        .select(
            "capacity_name",
            F.date_add("usage_date", "offset").alias("usage_date"),
            zero_if_null(F.when(F.col("offset") == 0, F.col("billed_cost"))).alias(
                "day_cost"
            ),
        )
    )
    return gap_filled_df.select(
        "*",
        F.sum("day_cost")
        .over(month_window.orderBy("usage_date"))
        .alias("month_to_date"),
        F.sum("day_cost")
        .over(date_window.rowsBetween(-6, Window.currentRow))
        .alias("trailing_week"),
    )


def rate_change_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rate history of each capacity and meter. Unbilled days do not end a period."""
    meter_window = Window.partitionBy("capacity_name", "meter_key")
    date_window = meter_window.orderBy("usage_date")
    rates = compute_known_rates(open_model(spark, source))
    rates = rates.withColumn("rate_before", F.lag("rounded_rate").over(date_window))
    return (
        add_run_ids(
            rates, date_window, continues=F.col("rounded_rate") == F.col("rate_before")
        )
        .groupBy("capacity_name", "meter_key", "run")
        .agg(
            F.min("usage_date").alias("first_date"),
            F.max("usage_date").alias("last_date"),
            F.count("*").cast("int").alias("billed_days"),
            F.min("rounded_rate").alias("rate"),
            F.min_by("rate_before", "usage_date").alias("previous_rate"),
        )
        .drop("run")
    )


def billing_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find date ranges where a capacity has usage but no billing data, so they can be backfilled."""
    model = open_model(spark, source)
    join_keys = ["capacity_name", "usage_date"]
    usage_by_id = (
        model.consumption(USAGE, model.calendar)
        .filter(F.col("sum_cu") > 0)
        .groupBy("capacity_id", "usage_date")
        .agg(*sum_columns("sum_cu"))
    )
    daily_usage = (
        with_recorded_capacity(model, usage_by_id, "inner")
        .groupBy(*join_keys)
        .agg(*sum_columns("sum_cu"))
    )
    billed_days = (
        model.ledger(model.calendar)
        .select("resource_name", "usage_date")
        .toDF(*join_keys)
    )
    gaps = daily_usage.join(billed_days.distinct(), join_keys, "left_anti")

    date_window = Window.partitionBy("capacity_name").orderBy("usage_date")
    is_consecutive = (
        F.datediff("usage_date", F.lag("usage_date").over(date_window)) == 1
    )
    return (
        add_run_ids(gaps, date_window, continues=is_consecutive)
        .groupBy("capacity_name", "run")
        .agg(
            F.min("usage_date").alias("first_date"),
            F.max("usage_date").alias("last_date"),
            F.count("*").cast("int").alias("gap_days"),
            USAGE.total_quantity(),
        )
        .drop("run")
    )


def _aggregate_monthly_bill(model: CostModel, *by: str) -> DataFrame:
    """Sum the full bill per `by` columns and month. Dates outside the calendar get a null month."""
    month = month_start(model.calendar.day_or_null())
    return model.ledger().groupBy(*by, month).agg(*sum_columns(*BILLING_AMOUNTS))
