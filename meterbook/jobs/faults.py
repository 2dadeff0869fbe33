"""Data quality report of the ledger lines that cannot be joined or priced, for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.dates import date_from_number
from meterbook.functions.keys import resource_name
from meterbook.model.facts import BILLING_AMOUNTS, filter_capacity_lines
from meterbook.sources.landing import RawSource, open_raw
from meterbook.sources.tables import SnapshotTable
from meterbook.sources.warehouse import resolve_target_folder

_COLUMNS = """
    subscription_id string, resource_id string, meter string, usage_date int,
    pre_tax_cost double, usage_quantity double, landed_at timestamp_ntz, faults string"""


def faulty_lines(cost_lines: DataFrame) -> DataFrame:
    """Return the capacity lines with an invalid date, resource path, meter, cost or quantity.

    `faults` lists the failed checks. Negative amounts are corrections and are considered valid.
    """
    checks = {
        "date": date_from_number(F.col("usage_date")).isNull(),
        "path": resource_name("resource_id").isNull(),
        "meter": F.isnull("meter") | ~F.col("meter").rlike("[a-zA-Z]"),
        "cost": F.isnull("pre_tax_cost"),
        "quantity": F.isnull("usage_quantity") | (F.col("usage_quantity") == 0),
    }
    failed_checks = F.concat_ws(
        ",", *[F.when(is_invalid, name) for name, is_invalid in checks.items()]
    )
    line_columns = [
        "subscription_id",
        "resource_id",
        "meter",
        "usage_date",
        *BILLING_AMOUNTS,
        "landed_at",
    ]
    return (
        filter_capacity_lines(cost_lines)
        .select(*line_columns, failed_checks.alias("faults"))
        .filter("faults <> ''")
    )


def billing_line_faults(
    spark: SparkSession, source: RawSource, *, target: str | None = None
) -> DataFrame:
    """Overwrite the table of invalid ledger lines, and return it."""
    table = SnapshotTable(
        spark, f"{resolve_target_folder(spark, target)}/faulty_lines", _COLUMNS
    )
    table.overwrite(faulty_lines(open_raw(spark, source)["cost_lines"]))
    return table.read()
