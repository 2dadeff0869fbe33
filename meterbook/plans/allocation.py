"""Reconciliation of allocated and billed cost, and ways to charge what default allocation misses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.functions.amounts import (
    net_sum,
    zero_if_null,
    round_rate,
    sum_columns,
    totals,
)
from meterbook.functions.dates import month_start
from meterbook.functions.keys import name_key
from meterbook.model.expansion import (
    with_listed_flag,
    with_meter,
    with_recorded_capacity,
)
from meterbook.model.facts import CONSUMPTION_KINDS, USAGE
from meterbook.model.pricing import (
    COST_COLUMNS,
    GRAIN,
    reconcile_billing_with_costs,
    compute_calendar_rates,
    aggregate_capacity_bills,
    aggregate_daily_quantities,
    aggregate_metered_quantities,
    join_listed_workspaces,
    apply_rates,
    priced,
    side_by_side,
    total_cost,
    compute_unit_rates,
)
from meterbook.model.star import (
    WORKSPACE_CAPACITY_KEY,
    LandedSource,
    Source,
    open_landed,
    open_model,
)
from meterbook.operators.joins import attach, union_by_name
from meterbook.scratch import materialize


def unpriced_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize unpriced usage and storage by capacity and first applicable reason.

    The reasons are, in order: a missing 'amount', a 'date' outside the calendar, an unknown or
    unnamed 'capacity', an unlisted 'workspace', an unmapped 'operation', and no billed 'rate'.
    """
    model = open_model(spark, source)
    keys = ["fact_name", "usage_date", *WORKSPACE_CAPACITY_KEY, "operation_name"]
    consumption = union_by_name(
        model.consumption(kind)
        .withColumns(
            {"fact_name": F.lit(kind.fact), "usage_date": model.calendar.day_or_null()}
        )
        .select(*keys, F.col(kind.charged_amount).alias("amount"))
        for kind in CONSUMPTION_KINDS
    )
    daily_df = consumption.groupBy(*keys, F.isnull("amount").alias("blank")).agg(
        F.count("*").alias("row_count"), *sum_columns("amount")
    )
    enriched_df = with_listed_flag(
        model, with_recorded_capacity(model, with_meter(model, daily_df))
    )
    reason = (
        F.when(F.col("blank"), "amount")
        .when(F.isnull("usage_date"), "date")
        .when(F.isnull("capacity_name"), "capacity")
        .when(~F.col("listed"), "workspace")
        .when(F.isnull("meter_key"), "operation")
        .when(F.isnull("max_rate"), "rate")
    )
    return (
        apply_rates(enriched_df, compute_calendar_rates(model), kinds=(), how="left")
        .groupBy("fact_name", reason.alias("reason"), "capacity_id")
        .agg(*sum_columns("row_count", "amount"))
        .filter(F.col("reason").isNotNull())
    )


def bill_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return billed cost, allocated cost and the recovery ratio per capacity, month and meter.

    Idle time is not recovered. A meter billed at several prices may recover more than its bill,
    since all its usage is priced at the maximum rate.
    """
    model = open_model(spark, source)
    monthly_df = (
        reconcile_billing_with_costs(model)
        .withColumn("allocated_cost", total_cost())
        .groupBy("capacity_name", month_start(), "meter_key")
        .agg(*totals("billed_cost", "allocated_cost"))
        .withColumn("recovery", F.try_divide("allocated_cost", "billed_cost"))
    )
    return attach(monthly_df, model.capacity_names, ["capacity_name"], "left_semi")


def full_bill_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Prorate each capacity's full monthly bill, including idle time, by allocated workspace cost.

    If no workspace has a positive cost, the entire bill is assigned to a null workspace, so
    `charged_cost` always sums to the bill.
    """
    model = open_model(spark, source)
    bill_keys = ["capacity_name", "month_start"]
    direct_costs = materialize(
        priced(model, CONSUMPTION_KINDS)
        .groupBy("capacity_name", month_start(), "workspace_id")
        .agg(net_sum(total_cost()).alias("direct_cost"))
        .filter(F.col("direct_cost") > 0)
    )
    direct_totals = direct_costs.groupBy(*bill_keys).agg(
        F.sum("direct_cost").alias("base")
    )
    bills = materialize(
        aggregate_capacity_bills(model, month_start()).join(
            direct_totals, bill_keys, "left"
        )
    )

    prorated_cost = F.col("billed_cost") * F.col("direct_cost") / F.col("base")
    allocated_df = attach(direct_costs, bills, bill_keys, "inner").withColumn(
        "charged_cost", prorated_cost
    )
    unallocated_df = bills.filter(F.col("base").isNull()).withColumns(
        {"direct_cost": F.lit(0.0), "charged_cost": F.col("billed_cost")}
    )
    return union_by_name([allocated_df, unallocated_df]).select(
        *bill_keys, "workspace_id", "direct_cost", "charged_cost"
    )


def greatest_rate_premium(spark: SparkSession, source: Source) -> DataFrame:
    """Return the extra cost of pricing at the daily maximum rate, per capacity, month and meter.

    `blended_cost` prices the same consumption at the daily average rate, weighted by billed
    quantity and rounded like the maximum rate. A large `premium` indicates a meter whose users
    all pay the rate of its most expensive sub-category. A single-price meter has no premium.
    """
    model = open_model(spark, source)
    rated_billing = model.billing(model.calendar).filter(F.isnotnull("rate"))
    mean_rate = F.try_divide(net_sum("pre_tax_cost"), net_sum("usage_quantity"))
    rates = compute_unit_rates(
        rated_billing,
        further=[F.coalesce(mean_rate, F.max("rate")).alias("blended_rate")],
    )
    blended_rate = F.col("blended_rate")
    blended_cost = (
        zero_if_null("cu_hours") * round_rate(blended_rate)
        + zero_if_null("gb_months") * blended_rate
    )
    return (
        apply_rates(
            aggregate_metered_quantities(model, CONSUMPTION_KINDS),
            rates,
            CONSUMPTION_KINDS,
        )
        .groupBy("capacity_name", month_start(), "meter_key")
        .agg(
            F.sum(total_cost()).alias("cost"), F.sum(blended_cost).alias("blended_cost")
        )
        .withColumn("premium", F.col("cost") - F.col("blended_cost"))
    )


def item_cost_last_known_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return compute cost per day, capacity and meter, pricing unbilled days at the last known rate.

    Rates are forward-filled within each capacity and meter partition, which has one row per day.
    """
    dated_rate = F.struct(
        F.col("usage_date").alias("rate_date"), F.col("rounded_rate").alias("rate")
    )
    fill_window = (
        Window.partitionBy("capacity_name", "meter_key")
        .orderBy("usage_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_known_rate = F.last(
        F.when(F.isnotnull("max_rate"), dated_rate), ignorenulls=True
    ).over(fill_window)
    return (
        side_by_side(open_model(spark, source), [USAGE])
        .withColumn("quote", last_known_rate)
        .filter(F.col("cu_hours").isNotNull())
        .select(*GRAIN, "cu_hours", "quote.*")
        .withColumn("cost", F.col("cu_hours") * F.col("rate"))
    )


def moved_workspace_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cost left uncharged because a workspace is no longer listed on its capacity.

    These rows are priced on their recorded capacity. The `situation` is 'moved' if the workspace
    is listed elsewhere, and 'unlisted' if it is not listed at all.
    """
    model = open_model(spark, source)
    daily_df = aggregate_daily_quantities(model, CONSUMPTION_KINDS).filter(
        F.col("workspace_id").isNotNull()
    )
    unmatched_df = attach(
        daily_df, model.workspaces, WORKSPACE_CAPACITY_KEY, "left_anti"
    )
    unmatched_df = with_recorded_capacity(
        model, with_meter(model, unmatched_df, "inner"), "inner"
    )
    costs = (
        apply_rates(unmatched_df, compute_calendar_rates(model), CONSUMPTION_KINDS)
        .groupBy(*WORKSPACE_CAPACITY_KEY)
        .agg(
            F.min("usage_date").alias("first_date"),
            F.max("usage_date").alias("last_date"),
            *totals(*COST_COLUMNS),
        )
    )
    listed_workspaces = model.workspaces.select(
        "workspace_id", F.lit("moved").alias("situation")
    ).distinct()
    return (
        attach(costs, listed_workspaces, ["workspace_id"])
        .fillna({"situation": "unlisted"})
        .select(
            *WORKSPACE_CAPACITY_KEY,
            "situation",
            "first_date",
            "last_date",
            *COST_COLUMNS,
        )
    )


def override_cost_impact(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Compare each overridden operation's monthly cost under its override and published meters."""
    model = open_landed(spark, source)
    meter_scenarios = (
        model.resolved_meters.filter("overridden")
        .select(
            "operation_key",
            F.struct("meter_key", "published_meter_key").alias("meters"),
            F.posexplode(F.array("meter_key", "published_meter_key")).alias(
                "way", "meter_key"
            ),
        )
        .filter(F.col("meter_key").isNotNull())
    )
    daily_df = aggregate_daily_quantities(model, CONSUMPTION_KINDS).withColumn(
        "operation_key", name_key("operation_name")
    )
    scenario_df = join_listed_workspaces(
        model, attach(daily_df, meter_scenarios, ["operation_key"], "inner")
    )
    cost_exprs = [
        zero_if_null(F.sum(F.when(F.col("way") == scenario_index, total_cost()))).alias(
            name
        )
        for scenario_index, name in enumerate(["cost", "published_cost"])
    ]
    return (
        apply_rates(scenario_df, compute_calendar_rates(model), CONSUMPTION_KINDS)
        .groupBy("operation_key", month_start(), "meters")
        .agg(*cost_exprs)
        .select("operation_key", "month_start", "meters.*", "cost", "published_cost")
    )
