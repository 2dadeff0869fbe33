"""Aggregate source records into the three daily fact tables: usage, storage and billing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.amounts import SECONDS_PER_HOUR, net_sum, sum_columns
from meterbook.functions.dates import date_from_number, date_number
from meterbook.functions.keys import capacity_workspace_key, name_key, resource_name
from meterbook.operators.partitioning import aggregate_by_day
from meterbook.periods import Period

CAPACITY_RESOURCE_TYPE = "p.compute/capacities"

BILLING_KEY = (
    "usage_date",
    "resource_id",
    "meter",
    "resource_guid",
    "meter_sub_category",
    "currency",
)
BILLING_AMOUNTS = ("pre_tax_cost", "usage_quantity")


@dataclass(frozen=True)
class ConsumptionKind:
    """A type of workspace consumption (usage or storage) and how it is billed."""

    fact: str
    records: str
    details: tuple[str, ...]
    amounts: tuple[str, ...]
    charged_amount: str
    per_billed_unit: int
    quantity: str
    rate: str
    cost: str

    def total_quantity(self) -> Column:
        """Sum the charged amount and convert it to billing units."""
        return (F.sum(self.charged_amount) / self.per_billed_unit).alias(self.quantity)


USAGE = ConsumptionKind(
    fact="usage",
    records="usage_records",
    details=("item_kind", "item_name"),
    amounts=("sum_cu", "sum_duration"),
    charged_amount="sum_cu",
    per_billed_unit=SECONDS_PER_HOUR,
    quantity="cu_hours",
    rate="rounded_rate",
    cost="compute_cost",
)

# A day of storage is billed as 1/30 of a month, regardless of the month's length.
STORAGE = ConsumptionKind(
    fact="storage",
    records="storage_records",
    details=("workload_kind", "workload_operation_key"),
    amounts=("utilization_in_gb", "static_storage_in_gb"),
    charged_amount="static_storage_in_gb",
    per_billed_unit=30,
    quantity="gb_months",
    rate="max_rate",
    cost="storage_cost",
)

CONSUMPTION_KINDS = (USAGE, STORAGE)
FACT_RECORDS = (USAGE.records, STORAGE.records, "cost_lines")

# Items have no id, and their names are not unique across workspaces.
ITEM_KEY = ("workspace_id", "item_kind", "item_name")


def get_dated_records(records: DataFrame, period: Period | None = None) -> DataFrame:
    """Return usage or storage records with a `usage_date`, optionally filtered to `period`.

    Records partitioned by `usage_date` already have the column and benefit from partition pruning.
    Spark cannot push filters on a timestamp without a time zone down to Parquet.
    """
    if "usage_date" not in records.columns:
        records = records.withColumn("usage_date", F.col("usage_ts").cast("date"))
    return records if period is None else records.filter(period.covers())


def filter_with_amount(dated_records: DataFrame, kind: ConsumptionKind) -> DataFrame:
    """Keep records with at least one non-null amount."""
    return dated_records.filter(F.coalesce(*kind.amounts).isNotNull())


def aggregate_daily_consumption(
    dated_records: DataFrame, kind: ConsumptionKind, day_count: int = 1
) -> DataFrame:
    """Sum amounts by day, workspace, item or workload, and operation, and add join keys.

    Pass `day_count` when the result will be written, to partition it by day.
    """
    group_keys = [
        "workspace_id",
        "workspace_name",
        "capacity_id",
        *kind.details,
        "operation_name",
    ]
    records = filter_with_amount(dated_records, kind)
    return (
        aggregate_by_day(
            records, ["usage_date", *group_keys], sum_columns(*kind.amounts), day_count
        )
        .withColumn("capacity_workspace_key", capacity_workspace_key())
        .withColumn("operation_key", name_key("operation_name"))
    )


def storage_levels(dated_records: DataFrame) -> DataFrame:
    """Return the gigabytes stored per workspace and day as `level_gb`."""
    return (
        dated_records.dropna(
            subset=["workspace_id", "usage_date", "static_storage_in_gb"]
        )
        .groupBy("workspace_id", "usage_date")
        .agg(F.sum("static_storage_in_gb").alias("level_gb"))
    )


def filter_capacity_lines(cost_lines: DataFrame) -> DataFrame:
    """Keep the cost lines for capacities, excluding the provider's other services."""
    return cost_lines.filter(F.col("resource_type") == CAPACITY_RESOURCE_TYPE)


def get_dated_lines(cost_lines: DataFrame, period: Period | None = None) -> DataFrame:
    """Return capacity lines with `usage_date` parsed as a date, optionally filtered to `period`."""
    lines = filter_capacity_lines(cost_lines)
    date_int = F.col("usage_date")
    if period is None:
        return lines.withColumn("usage_date", date_from_number(date_int))
    # Filter on the integer for predicate pushdown, then drop invalid dates such as 20250230.
    lines = lines.filter(
        date_int.between(date_number(period.first), date_number(period.last))
    )
    return lines.withColumn("usage_date", date_from_number(date_int)).dropna(
        subset=["usage_date"]
    )


def with_billing_keys(lines: DataFrame) -> DataFrame:
    """Add `resource_name` and `meter_key`, the join keys to capacities and meters."""
    return lines.withColumns(
        {"resource_name": resource_name("resource_id"), "meter_key": name_key("meter")}
    )


def with_keys_and_rate(df: DataFrame) -> DataFrame:
    """Add the billing keys and the unit cost `rate`, which is null for a zero or null quantity."""
    return with_billing_keys(df).withColumn("rate", F.try_divide(*BILLING_AMOUNTS))


def daily_billing(lines: DataFrame, day_count: int = 1) -> DataFrame:
    """Aggregate dated lines into billing rows, so instalments and corrections share one rate.

    Pass `day_count` when the result will be written, to partition it by day.
    """
    aggregates = [net_sum(column).alias(column) for column in BILLING_AMOUNTS]
    return with_keys_and_rate(
        aggregate_by_day(lines, BILLING_KEY, aggregates, day_count)
    )
