"""Capacity planning and budgeting: utilization, activity, growth, forecasts and segmentation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.functions.amounts import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    zero_if_null,
    sum_columns,
    totals,
)
from meterbook.functions.dates import month_start
from meterbook.functions.keys import name_key
from meterbook.model.facts import (
    CONSUMPTION_KINDS,
    ITEM_KEY,
    STORAGE,
    USAGE,
    storage_levels,
)
from meterbook.model.star import (
    WORKSPACE_CAPACITY_KEY,
    LandedSource,
    Source,
    open_landed,
    open_model,
)
from meterbook.operators.clustering import cluster_points
from meterbook.operators.graphs import connected_components
from meterbook.operators.joins import attach, union_by_name
from meterbook.periods import Period
from meterbook.scratch import materialize

FORECAST_MONTH = date(2025, 4, 1)
PROJECTION_DAY = date(2025, 5, 31)
SIZING_PERIOD = Period.ending(date(2025, 4, 30), days=60)

# 2^14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# A quantile's rank error is at most its group's row count divided by this value.
_QUANTILE_ACCURACY = 2000


def capacity_utilization(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Return each sized capacity's monthly usage as a fraction of its provisioned units.

    A `peak_day_load` above 1 indicates an undersized capacity, and a low `mean_load` an
    oversized one.
    """
    model = open_landed(spark, source)
    daily_usage = (
        model.consumption(USAGE)
        .filter(F.isnotnull("usage_ts") & F.isnotnull("sum_cu"))
        .groupBy("capacity_id", "usage_date", F.hour("usage_ts"))
        .agg(F.sum("sum_cu").alias("hour_cu"))
        .groupBy("capacity_id", "usage_date")
        .agg(F.sum("hour_cu").alias("day_cu"), F.max("hour_cu").alias("peak_hour_cu"))
    )
    day_load = F.col("day_cu") / (F.col("units") * SECONDS_PER_DAY)
    hour_load = F.col("peak_hour_cu") / (F.col("units") * SECONDS_PER_HOUR)
    return (
        attach(daily_usage, model.sized_capacities, ["capacity_id"], "inner")
        .withColumn("month_start", month_start())
        .groupBy("capacity_id", "month_start", "units")
        .agg(
            F.count("*").cast("int").alias("active_days"),
            F.count_if(day_load > 1).cast("int").alias("overloaded_days"),
            (F.sum(day_load) / F.dayofmonth(F.last_day("month_start"))).alias(
                "mean_load"
            ),
            F.max(day_load).alias("peak_day_load"),
            F.max(hour_load).alias("peak_hour_load"),
        )
    )


def capacity_size_advice(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = SIZING_PERIOD,
    share: float = 0.9,
) -> DataFrame:
    """Recommend the smallest size that covers each capacity's usage on a `share` of its active days.

    The remaining days are treated as spikes that are not worth provisioning for. Sizes are powers
    of two, starting at 2 units. The `advice` is 'grow', 'keep' or 'shrink', or 'pause' for a
    capacity that was idle in `period`.
    """
    model = open_model(spark, source)
    daily_cu_percentile = F.expr(
        f"percentile_disc({float(share)}) WITHIN GROUP (ORDER BY sum_cu)"
    )
    demand = (
        model.consumption(USAGE, period)
        .groupBy("capacity_id", "usage_date")
        .agg(*totals("sum_cu"))
        .filter(F.col("sum_cu") > 0)
        .groupBy("capacity_id")
        .agg((daily_cu_percentile / SECONDS_PER_DAY).alias("needed_units"))
    )
    # To round n up to a power of two, use the bit length of n - 1 as the exponent.
    exponent = F.length(F.bin(F.ceil("needed_units") - 1))
    advised_units = F.col("advised_units")
    current_units = F.col("units")
    advice = (
        F.when(advised_units == 0, "pause")
        .when(advised_units < current_units, "shrink")
        .when(F.col("needed_units") > current_units, "grow")
        .otherwise("keep")
    )
    return (
        model.sized_capacities.join(demand, "capacity_id", "left")
        .withColumn("advised_units", F.pow(2, exponent).cast("bigint"))
        .fillna(0, ["needed_units", "advised_units"])
        .withColumn("advice", advice)
    )


def capacity_move_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group capacities into connected components, linked by workspaces that moved between them.

    Usage shifts within a group, so only the group total is comparable over time. Each group is
    identified by its lowest capacity id.
    """
    model = open_model(spark, source)
    tables = [
        *(model.consumption(kind) for kind in CONSUMPTION_KINDS),
        model.workspaces,
    ]
    assignments = materialize(
        union_by_name(t.select(*WORKSPACE_CAPACITY_KEY) for t in tables)
        .dropna()
        .distinct()
    )

    # Linking a workspace's capacities to a single hub gives the same components as linking all pairs.
    hubs = assignments.groupBy("workspace_id").agg(F.min("capacity_id").alias("home"))
    edges = attach(assignments, hubs, ["workspace_id"], "inner").select(
        "capacity_id", "home"
    )
    components = connected_components(edges).withColumnRenamed("node", "capacity_id")

    hub_workspace_count = F.count_if(F.col("capacity_id") == F.col("home")).alias(
        "workspaces"
    )
    members = (
        edges.groupBy("capacity_id")
        .agg(hub_workspace_count)
        .join(components, "capacity_id", "left")
        .withColumn("group_id", F.coalesce("component", "capacity_id"))
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("capacity_count"),
        F.sum("workspaces").alias("workspace_count"),
    )
    return attach(
        members.select("capacity_id", "group_id"), group_sizes, ["group_id"], "inner"
    )


def approx_active_items(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts of active items and workspaces per capacity and month.

    A null capacity or month marks the total over that dimension. HyperLogLog sketches are built
    once and then merged to produce the totals.
    """
    group_cols = ["capacity_id", "month_start"]
    hashed_keys = {
        "active_items": F.xxhash64(*ITEM_KEY),
        "active_workspaces": F.xxhash64("workspace_id"),
    }
    sketches = (
        open_model(spark, source)
        .consumption(USAGE)
        .filter(F.col("sum_cu") > 0)
        .dropna(subset=["capacity_id", "usage_date", *ITEM_KEY])
        .select(
            "capacity_id",
            month_start(),
            *[key.alias(name) for name, key in hashed_keys.items()],
        )
        .groupBy(*group_cols)
        .agg(
            *[F.hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in hashed_keys]
        )
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in hashed_keys
    ]
    # A cube over empty input has no rows, so add a null row to guarantee a grand total.
    with_grand_total = union_by_name(
        [sketches.cube(*group_cols).agg(*estimates), spark.range(1).select()]
    )
    return (
        with_grand_total.groupBy(*group_cols)
        .agg(*sum_columns(*hashed_keys))
        .fillna(0, list(hashed_keys))
    )


def approx_usage_percentiles(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Estimate the p50, p90 and p99 of hourly usage per item kind and operation."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "sum_cu", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        open_landed(spark, source)
        .consumption(USAGE)
        .filter(F.col("sum_cu").isNotNull())
        .groupBy("item_kind", name_key("operation_name").alias("operation_key"))
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def storage_growth_trend(
    spark: SparkSession,
    source: Source,
    *,
    project_to: date = PROJECTION_DAY,
    least_days: int = 14,
) -> DataFrame:
    """Fit each workspace's daily storage growth by least squares and extrapolate to `project_to`."""
    # Measure days relative to the projection date so that the intercept is the projected volume.
    day_offset = F.datediff("usage_date", F.lit(project_to))
    return (
        storage_levels(open_model(spark, source).consumption(STORAGE))
        .groupBy("workspace_id")
        .agg(
            F.count("*").cast("int").alias("observed_days"),
            F.regr_slope("level_gb", day_offset).alias("gb_per_day"),
            F.regr_intercept("level_gb", day_offset).alias("projected_gb"),
        )
        .filter(F.col("observed_days") >= least_days)
    )


def capacity_usage_forecast(
    spark: SparkSession,
    source: Source,
    *,
    month: date = FORECAST_MONTH,
    half_life_days: float = 28.0,
    least_days: int = 14,
) -> DataFrame:
    """Forecast each capacity's daily CU hours for `month`, using only data from before that month.

    Weekend usage is low and spikes do not recur, so the forecast is the weighted median of all
    earlier days of the same type (weekday or weekend). Weights halve every `half_life_days`.
    Idle days after a capacity's first usage count as 0. The result also includes the actual
    hours and the previous month's daily mean as a baseline. A capacity needs at least
    `least_days` days with usage in the previous month.
    """
    horizon = Period.month_of(month)
    previous_month = Period.month_of(horizon.day_before)

    capacities = (
        open_model(spark, source)
        .consumption(USAGE)
        .filter(F.col("usage_date") <= horizon.last)
        .filter(F.isnotnull("capacity_id") & F.isnotnull("sum_cu"))
        .groupBy("capacity_id", "usage_date")
        .agg(USAGE.total_quantity())
        .groupBy("capacity_id")
        .agg(
            F.min("usage_date").alias("first_used"),
            F.map_from_entries(
                F.collect_list(F.struct("usage_date", "cu_hours"))
            ).alias("by_day"),
            F.count_if(previous_month.covers()).alias("previous_days"),
            F.sum(F.when(previous_month.covers(), F.col("cu_hours"))).alias(
                "previous_hours"
            ),
        )
        .filter(F.col("previous_days") >= least_days)
    )
    offsets = F.sequence(F.lit(0), F.datediff(F.lit(horizon.last), "first_used"))
    daily_usage = (
        capacities.withColumn("offset", F.explode(offsets))
        .withColumn("usage_date", F.date_add("first_used", "offset"))
        .withColumn(
            "actual_hours", zero_if_null(F.try_element_at("by_day", "usage_date"))
        )
        .withColumn("weekend", F.weekday("usage_date") >= 5)
    )
    age_days = F.datediff(F.lit(horizon.first), "usage_date")
    weight = F.when(age_days > 0, F.pow(0.5, age_days / half_life_days))
    day_type_window = Window.partitionBy("capacity_id", "weekend")
    cumulative_weight = F.sum(weight).over(day_type_window.orderBy("actual_hours"))
    daily_usage = daily_usage.withColumn(
        "past_half", 2 * cumulative_weight >= F.sum(weight).over(day_type_window)
    )
    weighted_median = F.min(F.when(F.col("past_half"), F.col("actual_hours"))).over(
        day_type_window
    )
    return daily_usage.select(
        "capacity_id",
        "usage_date",
        F.greatest(weighted_median, F.lit(0.0)).alias("forecast_hours"),
        "actual_hours",
        (F.col("previous_hours") / previous_month.day_count).alias("baseline_hours"),
    ).filter(horizon.covers())


def workspace_usage_segments(
    spark: SparkSession, source: Source, *, segments: int = 5
) -> DataFrame:
    """Cluster workspaces by their share of compute per item kind, to plan shared capacities.

    `distance` measures how atypical a workspace is of its segment.
    """
    usage_by_kind = materialize(
        open_model(spark, source)
        .consumption(USAGE)
        .filter(
            F.isnotnull("workspace_id")
            & F.isnotnull("item_kind")
            & (F.col("sum_cu") > 0)
        )
        .groupBy("workspace_id", "item_kind")
        .agg(*sum_columns("sum_cu"))
    )
    workspace_totals = usage_by_kind.groupBy("workspace_id").agg(
        F.sum("sum_cu").alias("whole"), USAGE.total_quantity()
    )
    shares = attach(usage_by_kind, workspace_totals, ["workspace_id"], "inner").select(
        F.col("workspace_id").alias("point"),
        F.col("item_kind").alias("axis"),
        (F.col("sum_cu") / F.col("whole")).alias("value"),
    )
    assignments = cluster_points(shares, segments).toDF(
        "workspace_id", "segment", "distance"
    )
    return workspace_totals.drop("whole").join(assignments, "workspace_id")
