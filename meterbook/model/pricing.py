"""Cost allocation: multiply consumption by the daily rate for its capacity and meter.

Consumption is aggregated by day, workspace and operation before any join. This reduces shuffle
volume and avoids skew, since the busiest workspace ends up with no more rows than a low-volume one.

The rates table grows with the billing data, so the join strategy is left to Spark, whose
sort-merge join can spill to disk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.amounts import net_sum, zero_if_null, round_rate, sum_columns
from meterbook.model.expansion import with_billed_capacity, with_known_meter, with_meter
from meterbook.model.facts import CONSUMPTION_KINDS, USAGE, ConsumptionKind
from meterbook.model.star import WORKSPACE_CAPACITY_KEY, CostModel
from meterbook.operators.joins import attach, union_by_name

GRAIN = ("usage_date", "capacity_name", "meter_key")
"""The join keys shared by consumption and billing, and therefore the grain of a rate."""

COST_COLUMNS = tuple(kind.cost for kind in CONSUMPTION_KINDS)


def total_cost() -> Column:
    """Return the sum of compute and storage cost, treating null as 0."""
    return zero_if_null("compute_cost") + zero_if_null("storage_cost")


def compute_unit_rates(
    billing_df: DataFrame, by: Sequence[str] = (), further: Sequence[Column] = ()
) -> DataFrame:
    """Compute `max_rate`, `rounded_rate` and the `further` aggregates per grain and `by`.

    Groups without a rate are dropped. Resources and meters missing from the model are retained,
    but no consumption joins to them.
    """
    return _aggregate_rates(_rename_to_grain_columns(billing_df), by, further).filter(
        F.col("max_rate").isNotNull()
    )


def compute_pooled_rates(
    model: CostModel,
    billing_df: DataFrame,
    kind: ConsumptionKind,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute unit rates, pooling dates, capacities and meters missing from the model under null.

    For usage, each unknown meter keeps its own rate, identified by `billed_meter_key`.
    """
    pooled_df = with_billed_capacity(
        with_known_meter(model, billing_df), model.capacity_names
    )
    pooled_df = pooled_df.withColumn("usage_date", model.calendar.day_or_null())
    extra_keys = ["billed_meter_key"] if kind is USAGE else []
    return _aggregate_rates(
        pooled_df.filter(F.isnotnull("rate")), [*by, *extra_keys], further=()
    )


def is_pooled(date_col: str, capacity_name_col: str) -> Column:
    """Test whether a grain key pools all unknown dates or capacities, and so may be a hot key."""
    return F.isnull(date_col) | F.isnull(capacity_name_col)


def compute_calendar_rates(model: CostModel, by: Sequence[str] = ()) -> DataFrame:
    """Compute unit rates for the model's calendar period."""
    return compute_unit_rates(model.billing(model.calendar), by)


def compute_known_rates(model: CostModel) -> DataFrame:
    """Compute the calendar period's rates for listed capacity names and mapped meters only."""
    rates_df = attach(
        compute_calendar_rates(model), model.meters, ["meter_key"], "left_semi"
    )
    return attach(rates_df, model.capacity_names, ["capacity_name"], "left_semi")


def aggregate_capacity_bills(model: CostModel, *by: Column | str) -> DataFrame:
    """Sum the calendar period's `billed_cost` over all meters per listed `capacity_name` and `by`."""
    billed_cost = zero_if_null(net_sum("pre_tax_cost")).alias("billed_cost")
    bills_df = (
        model.ledger(model.calendar).groupBy("resource_name", *by).agg(billed_cost)
    )
    return with_billed_capacity(bills_df, model.capacity_names, "inner").drop(
        "resource_name"
    )


def aggregate_daily_quantities(
    model: CostModel, kinds: Sequence[ConsumptionKind], detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum consumption in billed units by day, workspace, operation and `detail_cols`.

    Covers the calendar period. Each kind has its own quantity column, which is null for groups
    with no consumption of that kind.
    """
    keys = ["usage_date", *WORKSPACE_CAPACITY_KEY, "operation_name", *detail_cols]
    consumption_df = union_by_name(
        model.consumption(kind, model.calendar)
        .filter(F.col(kind.charged_amount).isNotNull())
        .select(*keys, kind.charged_amount)
        for kind in kinds
    )
    return consumption_df.groupBy(*keys).agg(*[kind.total_quantity() for kind in kinds])


def join_listed_workspaces(model: CostModel, df: DataFrame) -> DataFrame:
    """Inner join to listed workspaces and named capacities, adding the attributes of both."""
    workspaces_df = model.workspaces.select(*WORKSPACE_CAPACITY_KEY, "provision_state")
    capacities_df = model.named_capacities.select(
        "capacity_id", "capacity_name", "region_name", "sku"
    )
    joined_df = attach(df, workspaces_df, WORKSPACE_CAPACITY_KEY, "inner")
    return attach(joined_df, capacities_df, ["capacity_id"], "inner")


def get_metered_quantities(
    model: CostModel, kinds: Sequence[ConsumptionKind], detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the daily quantities that match a meter and a capacity, ready to be joined to rates."""
    daily_df = aggregate_daily_quantities(model, kinds, detail_cols)
    return join_listed_workspaces(
        model, with_meter(model, daily_df, "inner", model.mapping_for(kinds))
    )


def aggregate_metered_quantities(
    model: CostModel, kinds: Sequence[ConsumptionKind], by: Sequence[str] = ()
) -> DataFrame:
    """Sum metered quantities per grain and `by`, which may include fact and dimension columns."""
    detail_cols = [
        column for column in by if any(column in kind.details for kind in kinds)
    ]
    quantity_sums = sum_columns(*[kind.quantity for kind in kinds])
    return (
        get_metered_quantities(model, kinds, detail_cols)
        .groupBy(*GRAIN, *by)
        .agg(*quantity_sums)
    )


def with_costs(df: DataFrame, kinds: Sequence[ConsumptionKind]) -> DataFrame:
    """Add a cost column for each kind. `df` must already have the quantity and rate columns."""
    return df.withColumns(
        {kind.cost: F.col(kind.quantity) * F.col(kind.rate) for kind in kinds}
    )


def select_charges(df: DataFrame, kind: ConsumptionKind, *keys: str) -> DataFrame:
    """Select `keys`, followed by the kind's quantity, applicable `rate` and `cost`."""
    rate = F.col(kind.rate)
    return df.select(
        *keys,
        kind.quantity,
        rate.alias("rate"),
        (F.col(kind.quantity) * rate).alias("cost")
    )


def apply_rates(
    metered_df: DataFrame,
    rates_df: DataFrame,
    kinds: Sequence[ConsumptionKind],
    how: str = "inner",
) -> DataFrame:
    """Join rates to metered rows and compute costs. Any number of rows may share a grain key.

    An inner join drops rows without a rate.
    """
    return with_costs(attach(metered_df, rates_df, GRAIN, how), kinds)


def priced(
    model: CostModel, kinds: Sequence[ConsumptionKind], detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Return metered rows that have a rate, with their costs, for reports by workspace or item."""
    return apply_rates(
        get_metered_quantities(model, kinds, detail_cols),
        compute_calendar_rates(model),
        kinds,
    )


def compute_priced_totals(
    model: CostModel, kinds: Sequence[ConsumptionKind], by: Sequence[str] = ()
) -> DataFrame:
    """Return metered totals that have a rate, with their costs. `by` does not affect the rates."""
    if by:
        return apply_rates(
            aggregate_metered_quantities(model, kinds, by),
            compute_calendar_rates(model),
            kinds,
        )
    has_consumption = F.coalesce(*[kind.quantity for kind in kinds]).isNotNull()
    return with_costs(
        side_by_side(model, kinds).filter(has_consumption & F.isnotnull("max_rate")),
        kinds,
    )


def side_by_side(model: CostModel, kinds: Sequence[ConsumptionKind]) -> DataFrame:
    """Aggregate the calendar period's billing and metered consumption to one row per grain key."""
    return aggregate_billing_and_consumption(
        model.billing(model.calendar), get_metered_quantities(model, kinds), kinds
    )


def aggregate_billing_and_consumption(
    billing_df: DataFrame, consumption_df: DataFrame, kinds: Sequence[ConsumptionKind]
) -> DataFrame:
    """Compute rates, `billed_cost`, `billing_rows` and quantities per grain key in either input.

    Billing and consumption are unioned before aggregation, which avoids a join.
    """
    quantity_cols = [kind.quantity for kind in kinds]
    billed_df = _rename_to_grain_columns(billing_df).select(
        *GRAIN, "rate", "pre_tax_cost"
    )
    return _aggregate_rates(
        union_by_name(
            [
                billed_df.withColumn("billed", F.lit(True)),
                consumption_df.select(*GRAIN, *quantity_cols),
            ]
        ),
        by=(),
        further=[
            net_sum("pre_tax_cost").alias("billed_cost"),
            F.count("billed").alias("billing_rows"),
            *sum_columns(*quantity_cols),
        ],
    )


def reconcile_billing_with_costs(model: CostModel) -> DataFrame:
    """Return each billed grain key in the calendar period with its allocated quantities and costs."""
    billed_df = side_by_side(model, CONSUMPTION_KINDS).filter(F.col("billing_rows") > 0)
    has_rate = F.col("max_rate").isNotNull()
    priced_quantities = {
        kind.quantity: F.when(has_rate, F.col(kind.quantity))
        for kind in CONSUMPTION_KINDS
    }
    return with_costs(billed_df, CONSUMPTION_KINDS).withColumns(priced_quantities)


def _rename_to_grain_columns(billing_df: DataFrame) -> DataFrame:
    return billing_df.withColumnRenamed("resource_name", "capacity_name")


def _aggregate_rates(
    df: DataFrame, by: Sequence[str], further: Sequence[Column]
) -> DataFrame:
    """Take the maximum rate per group, since a meter can be billed at several prices in a day."""
    aggregated_df = df.groupBy(*GRAIN, *by).agg(
        F.max("rate").alias("max_rate"), *further
    )
    return aggregated_df.withColumn("rounded_rate", round_rate(F.col("max_rate")))
