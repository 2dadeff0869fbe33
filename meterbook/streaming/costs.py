"""Streaming jobs that price usage using either precomputed rates or a billing stream."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.amounts import zero_if_null, sum_columns
from meterbook.model.expansion import with_meter, with_workspace_and_capacity
from meterbook.model.facts import (
    BILLING_AMOUNTS,
    BILLING_KEY,
    USAGE,
    daily_billing,
    get_dated_lines,
    get_dated_records,
)
from meterbook.model.pricing import (
    GRAIN,
    select_charges,
    compute_known_rates,
    join_listed_workspaces,
    apply_rates,
    aggregate_billing_and_consumption,
)
from meterbook.model.star import WORKSPACE_CAPACITY_KEY, CostModel
from meterbook.operators.joins import union_by_name
from meterbook.scratch import cached, materialize
from meterbook.streaming.base import StreamJob, add_to_totals, append_once

_USAGE_GROUP_KEY = ("usage_date", *WORKSPACE_CAPACITY_KEY, "operation_name")


class WorkspaceCost(StreamJob):
    """Calculate daily compute cost per workspace, using the model's rates as of job creation.

    Unpriced records are counted so that an incomplete cost can be distinguished from a low one.
    """

    inputs = ("usage_records",)

    def __init__(self, spark: SparkSession, folder: str, model: CostModel) -> None:
        super().__init__(spark, folder)
        self.model = model.with_placements_saved()
        self.rates = materialize(compute_known_rates(model))
        self.costs = self._table(
            "costs",
            """workspace_id string, usage_date date, priced_rows bigint, unpriced_rows bigint,
            cu_hours double, cost double""",
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        valid_df = records_df.dropna(subset=["workspace_id", "usage_ts"])
        return get_dated_records(valid_df).select(*_USAGE_GROUP_KEY, "sum_cu")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.groupBy(*_USAGE_GROUP_KEY).agg(
            F.count("*").alias("rows"),
            F.count("sum_cu").alias("amounts"),
            USAGE.total_quantity(),
        )
        daily_df = with_workspace_and_capacity(
            self.model, with_meter(self.model, daily_df)
        )
        is_priced = F.col("compute_cost").isNotNull()
        priced_rows = F.sum(F.when(is_priced, F.col("amounts")).otherwise(0))
        aggregations = {
            "priced_rows": priced_rows,
            "unpriced_rows": F.sum("rows") - priced_rows,
            "cu_hours": zero_if_null(F.sum(F.when(is_priced, F.col("cu_hours")))),
            "cost": zero_if_null(F.sum("compute_cost")),
        }
        batch_totals_df = (
            apply_rates(daily_df, self.rates, [USAGE], "left")
            .groupBy("workspace_id", "usage_date")
            .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        )
        with cached(batch_totals_df) as increments_df:
            add_to_totals(self.costs, increments_df, list(aggregations), batch_id)

    def result(self) -> DataFrame:
        return self.costs.read()


class MeterCost(StreamJob):
    """Calculate compute cost per day, capacity and meter from the usage and ledger line streams.

    Per-batch totals are stored for each input, and dates affected by either are repriced. Usage
    therefore has a null cost until its billing data arrives, and a correction can change the rate.
    Both streams run in a single query to prevent concurrent writes to the cost table.
    """

    inputs = ("usage_records", "cost_lines")

    def __init__(self, spark: SparkSession, folder: str, model: CostModel) -> None:
        super().__init__(spark, folder)
        self.model = model
        hours_schema = (
            "usage_date date, capacity_name string, meter_key string, cu_hours double"
        )
        self.hours = self._table("hours", hours_schema)
        self.costs = self._table("costs", f"{hours_schema}, rate double, cost double")
        self.bill = self._table(
            "bill",
            """usage_date date, resource_id string, meter string, resource_guid string,
            meter_sub_category string, currency string, pre_tax_cost double,
            usage_quantity double""",
        )

    def prepare(self, records_df: DataFrame, cost_lines_df: DataFrame) -> DataFrame:
        usage_df = get_dated_records(records_df, self.model.calendar).filter(
            F.col("sum_cu").isNotNull()
        )
        billing_df = get_dated_lines(cost_lines_df, self.model.calendar)
        return union_by_name(
            [
                usage_df.select(
                    F.lit("usage").alias("side"), *_USAGE_GROUP_KEY, "sum_cu"
                ),
                billing_df.select(
                    F.lit("bill").alias("side"), *BILLING_KEY, *BILLING_AMOUNTS
                ),
            ]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        billing_df = daily_billing(batch_df.filter("side = 'bill'")).select(
            *self.bill.declared.names
        )
        affected_dates = {
            *append_once(self.bill, billing_df, batch_id),
            *append_once(
                self.hours, self._hours(batch_df.filter("side = 'usage'")), batch_id
            ),
        }
        if affected_dates:
            self.costs.replace_days(affected_dates, self._costs(affected_dates))

    def result(self) -> DataFrame:
        return self.costs.read()

    def _hours(self, records_df: DataFrame) -> DataFrame:
        daily_df = records_df.groupBy(*_USAGE_GROUP_KEY).agg(*sum_columns("sum_cu"))
        metered_df = join_listed_workspaces(
            self.model, with_meter(self.model, daily_df, "inner")
        )
        return metered_df.groupBy(*GRAIN).agg(USAGE.total_quantity())

    def _costs(self, dates: set[date]) -> DataFrame:
        billing_df = daily_billing(self.bill.read_days(dates))
        combined_df = aggregate_billing_and_consumption(
            billing_df, self.hours.read_days(dates), [USAGE]
        )
        return select_charges(
            combined_df.filter(F.col("cu_hours").isNotNull()), USAGE, *GRAIN
        )
