"""Cost driver analysis: top items, cost spikes, price changes and idle storage."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.functions.amounts import net_sum, sum_columns, totals
from meterbook.functions.dates import month_start
from meterbook.model.facts import ITEM_KEY, STORAGE, USAGE
from meterbook.model.pricing import priced, compute_priced_totals
from meterbook.model.star import Source, open_model
from meterbook.operators.joins import attach
from meterbook.operators.ordering import (
    get_previous_month_value,
    add_running_totals,
    get_top_n_per_group,
)
from meterbook.periods import Period

IDLE_PERIOD = Period.ending(date(2025, 4, 30), days=30)


def top_items_per_capacity(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """Return the top items by compute cost per capacity and month, with their share of the total."""
    group_cols = ["capacity_name", "month_start"]
    item_costs = (
        priced(open_model(spark, source), [USAGE], USAGE.details)
        .groupBy("capacity_name", month_start(), *ITEM_KEY)
        .agg(net_sum("compute_cost").alias("cost"))
    )
    top_items = get_top_n_per_group(
        item_costs,
        group_cols,
        [_round_for_ranking("cost").desc(), *ITEM_KEY],
        count,
        "cost_rank",
    )
    group_totals = item_costs.groupBy(*group_cols).agg(net_sum("cost").alias("whole"))
    return attach(top_items, group_totals, group_cols).select(
        *group_cols,
        "cost_rank",
        *ITEM_KEY,
        "cost",
        F.try_divide("cost", "whole").alias("share"),
    )


def item_cost_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cumulative share of compute cost for the top 1 through 100 percent of items."""
    tiers = (
        priced(open_model(spark, source), [USAGE], USAGE.details)
        .groupBy(*ITEM_KEY)
        .agg(net_sum("compute_cost").alias("each"))
        .groupBy("each")
        .agg(F.count("*").alias("items"))
    )
    tier_cost = F.col("each") * F.col("items")
    running_total_exprs = {"items_so_far": F.col("items"), "cost_so_far": tier_cost}
    tiers = add_running_totals(tiers, [F.col("each").desc()], running_total_exprs)
    total_items, total_cost = tiers.agg(F.sum("items"), net_sum(tier_cost)).first()

    # Each tier of equal-cost items covers the percentages whose cutoff item falls in that tier.
    first_percent = F.expr("(items_so_far - items) * 100 div all_items + 1")
    last_percent = F.expr("items_so_far * 100 div all_items")
    items_past_cutoff = F.col("items_so_far") - F.col("item_count")
    return (
        tiers.withColumn("all_items", F.lit(total_items).cast("bigint"))
        .withColumn(
            "top_percent",
            F.explode(
                F.when(
                    first_percent <= last_percent,
                    F.sequence(first_percent, last_percent),
                )
            ),
        )
        .withColumn("item_count", F.expr("(top_percent * all_items + 99) div 100"))
        .withColumn("cost", F.col("cost_so_far") - items_past_cutoff * F.col("each"))
        .select(
            F.col("top_percent").cast("int"),
            "item_count",
            "cost",
            F.try_divide("cost", F.lit(total_cost)).alias("share"),
        )
    )


def price_volume_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Split the monthly change in compute cost per capacity and meter into volume and price.

    `cost` equals `previous_cost` * `volume_index` * `price_index`. Both months must have
    positive hours and cost.
    """
    series_key = ["capacity_name", "meter_key"]
    hours = F.col("cu_hours")
    cost = F.col("compute_cost")
    previous_hours = F.col("previous_hours")
    previous_cost = F.col("previous_cost")
    previous_price = previous_cost / previous_hours
    return (
        compute_priced_totals(open_model(spark, source), [USAGE])
        .groupBy(*series_key, month_start())
        .agg(*totals("cu_hours", "compute_cost"))
        .filter((hours > 0) & (cost > 0))
        .withColumn("previous_hours", get_previous_month_value("cu_hours", series_key))
        .withColumn(
            "previous_cost", get_previous_month_value("compute_cost", series_key)
        )
        .filter(previous_cost.isNotNull())
        .select(
            *series_key,
            "month_start",
            cost.alias("cost"),
            previous_cost,
            (hours / previous_hours).alias("volume_index"),
            (cost / hours / previous_price).alias("price_index"),
            (hours * previous_price).alias("cost_at_old_price"),
        )
    )


def cost_spikes(
    spark: SparkSession,
    source: Source,
    *,
    factor: float = 3.0,
    history_days: int = 28,
    least_history: int = 14,
) -> DataFrame:
    """Find days on which a capacity's compute cost exceeds `factor` times its rolling median.

    The median uses the days with cost in the preceding `history_days` and requires at least
    `least_history` such days. The day's most expensive operation is reported as the likely cause.
    """
    operation_costs = compute_priced_totals(
        open_model(spark, source), [USAGE], by=["operation_key"]
    ).withColumn(
        "standing", F.struct(-_round_for_ranking("compute_cost"), "operation_key")
    )
    daily_costs = operation_costs.groupBy("capacity_name", "usage_date").agg(
        net_sum("compute_cost").alias("day_cost"),
        F.min("standing")["operation_key"].alias("top_operation_key"),
    )
    history_window = (
        Window.partitionBy("capacity_name")
        .orderBy(F.unix_date("usage_date"))
        .rangeBetween(-history_days, -1)
    )
    cost = F.col("day_cost")
    baseline = F.col("baseline")
    return (
        daily_costs.withColumn(
            "history", F.sort_array(F.collect_list(cost).over(history_window))
        )
        .filter(F.size("history") >= least_history)
        .withColumn("baseline", _median_of_sorted("history"))
        .filter((baseline > 0) & (cost > baseline * factor))
        .select(
            "capacity_name",
            "usage_date",
            cost,
            baseline,
            (cost / baseline).alias("spike_ratio"),
            "top_operation_key",
        )
    )


def idle_storage_workspaces(
    spark: SparkSession, source: Source, *, period: Period = IDLE_PERIOD
) -> DataFrame:
    """Find workspaces with storage cost but no compute in `period`, and their last active date."""
    model = open_model(spark, source)
    storage_costs = (
        priced(model.within(period), [STORAGE])
        .groupBy("workspace_id")
        .agg(*sum_columns("gb_months", "storage_cost"))
    )
    last_active = F.col("last_active_date")
    activity = (
        model.consumption(USAGE)
        .filter((F.col("sum_cu") > 0) & (F.col("usage_date") <= period.last))
        .groupBy("workspace_id")
        .agg(F.max("usage_date").alias("last_active_date"))
    )
    return (
        storage_costs.join(activity, "workspace_id", "left")
        .filter(last_active.isNull() | (last_active < period.first))
        .withColumn("idle_days", F.datediff(F.lit(period.last), last_active))
    )


def _round_for_ranking(cost: str) -> Column:
    """Round a cost so that floating-point summation order does not affect its rank."""
    return F.round(cost, 6)


def _median_of_sorted(array_col: str) -> Column:
    size = F.size(array_col)
    lower_index = ((size - 1) / 2).cast("int")
    upper_index = (size / 2).cast("int")
    return (F.get(array_col, lower_index) + F.get(array_col, upper_index)) / 2
