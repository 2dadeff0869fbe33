"""Data quality checks for issues in landed data that drop, double-count or delay cost."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.functions.amounts import zero_if_null
from meterbook.functions.keys import (
    FINGERPRINT_COLUMNS,
    capacity_workspace_key,
    fingerprint,
    name_key,
)
from meterbook.model.cadence import BILLING_LOAD_WINDOW, METRICS_LOAD_WINDOW
from meterbook.model.facts import CONSUMPTION_KINDS
from meterbook.model.star import (
    WORKSPACE_CAPACITY_KEY,
    LandedModel,
    LandedSource,
    open_landed,
)
from meterbook.operators.joins import attach, union_by_name
from meterbook.operators.merge import find_duplicate_keys
from meterbook.scratch import materialize
from meterbook.sources.schemas import get_content_columns


def unmatched_keys(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Return the unmatched foreign key values and their row counts for each model relationship.

    Relationships are named by source and target, e.g. 'usage_workspace'. Null keys never match.
    """
    model = open_landed(spark, source)
    in_calendar = (F.col("target") == "date") & F.col("key_value").between(
        str(model.calendar.first), str(model.calendar.last)
    )
    key_counts = (
        union_by_name(_count_foreign_keys(model))
        .filter(~in_calendar.eqNullSafe(True))
        .groupBy("table", "target", "key_value")
        .agg(F.sum("count").alias("row_count"))
    )
    relationship = F.concat_ws("_", "table", F.substring_index("target", "_", 1))
    unmatched = attach(
        key_counts, _get_dimension_keys(model), ["target", "key_value"], "left_anti"
    )
    return unmatched.select(
        relationship.alias("relationship"), "key_value", "row_count"
    )


def dimension_key_duplicates(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Find duplicate keys in the landed dimensions, which would fan out fact rows in a join.

    A `variant_count` of 1 means the rows are harmless exact duplicates.
    """
    raw = open_landed(spark, source).raw
    meters = (
        union_by_name([raw["meter_list"], raw["meter_overrides"]])
        .select("billing_meter")
        .distinct()
    )
    checks = {
        "capacity_name": (raw["capacities"], F.col("capacity_name")),
        "capacity_workspace_key": (raw["workspaces"], capacity_workspace_key()),
        "operation_key": (raw["meter_list"], name_key("operation_name")),
        "meter_key": (meters, name_key("billing_meter")),
    }
    return union_by_name(
        find_duplicate_keys(df.withColumn(name, key), name)
        for name, (df, key) in checks.items()
    )


def cleaned_key_collisions(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Find operation and meter names that normalize to the same join key or to an empty key.

    Most are harmless spelling variants, but normalization also strips digits, so 'Tier 1 Scan'
    collides with 'Tier 2 Scan'.
    """
    raw = open_landed(spark, source).raw
    mapping_tables = ("meter_list", "meter_overrides")
    name_sources = [
        *[
            ("operation", t, "operation_name")
            for t in ("usage_records", "storage_records", *mapping_tables)
        ],
        *[("meter", table, "billing_meter") for table in mapping_tables],
        ("meter", "cost_lines", "meter"),
    ]
    key_cols = ["name_kind", "cleaned_key"]
    spellings = materialize(
        union_by_name(
            raw[table].select(
                F.lit(kind).alias("name_kind"), F.col(column).alias("spelling")
            )
            for kind, table, column in name_sources
        )
        .filter(F.col("spelling").isNotNull())
        .groupBy("name_kind", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("cleaned_key", name_key("spelling"))
    )
    collisions = (
        spellings.groupBy(*key_cols)
        .agg(F.count("*").alias("spellings"))
        .filter((F.col("spellings") > 1) | (F.col("cleaned_key") == ""))
    )
    return attach(spellings, collisions, key_cols, "inner").select(
        "name_kind", "spelling", "cleaned_key", "spellings", "row_count"
    )


def repeated_fact_rows(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Count duplicate rows and sum the amount they add, per fact and landing date.

    Duplicates match on every column except `landed_at`. Rows are pre-aggregated by landing date,
    so even a heavily duplicated row contributes only a few rows to its window partition.
    """
    raw = open_landed(spark, source).raw
    facts = [
        (kind.fact, kind.records, kind.charged_amount) for kind in CONSUMPTION_KINDS
    ]
    facts.append(("billing", "cost_lines", "pre_tax_cost"))
    rows = union_by_name(
        raw[table]
        .withColumns(fingerprint(get_content_columns(table)))
        .select(
            F.lit(fact_name).alias("fact_name"),
            *FINGERPRINT_COLUMNS,
            F.col(amount_col).alias("amount"),
            F.col("landed_at").cast("date").alias("landed_date"),
        )
        for fact_name, table, amount_col in facts
    )
    fingerprint_window = Window.partitionBy(*FINGERPRINT_COLUMNS, "fact_name")
    is_first_landed_date = F.col("landed_date") == F.min("landed_date").over(
        fingerprint_window
    )
    return (
        rows.groupBy(*rows.columns)
        .count()
        .withColumn("surplus", F.col("count") - is_first_landed_date.cast("int"))
        .groupBy("fact_name", "landed_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum("surplus").alias("surplus_rows"),
            zero_if_null(F.sum(F.col("surplus") * F.col("amount"))).alias(
                "surplus_amount"
            ),
        )
    )


def late_arrivals(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Summarize the late-arriving rows that the nightly load missed, per fact and usage date."""
    model = open_landed(spark, source)
    facts = [
        (k.fact, model.consumption(k), k.charged_amount, METRICS_LOAD_WINDOW)
        for k in CONSUMPTION_KINDS
    ]
    facts.append(("billing", model.ledger(), "pre_tax_cost", BILLING_LOAD_WINDOW))
    delay_days = F.datediff(F.col("landed_at").cast("date"), "usage_date")
    rows = union_by_name(
        df.filter(F.col("usage_date").isNotNull()).select(
            F.lit(fact_name).alias("fact_name"),
            "usage_date",
            F.col(amount_col).alias("amount"),
            delay_days.alias("delay"),
            (delay_days > load_window.lag_days).alias("late"),
        )
        for fact_name, df, amount_col, load_window in facts
    )
    return rows.groupBy("fact_name", "usage_date").agg(
        F.count("*").alias("row_count"),
        zero_if_null(F.sum("amount")).alias("amount"),
        F.count_if("late").alias("late_rows"),
        zero_if_null(F.sum(F.when(F.col("late"), F.col("amount")))).alias(
            "late_amount"
        ),
        F.max("delay").alias("max_delay"),
    )


def _count_foreign_keys(model: LandedModel) -> Iterator[DataFrame]:
    """Yield, for each `table`, the `count` of rows referencing a `key_value` in a `target`.

    All foreign keys of a table are counted in a single scan.
    """

    def unpivot_foreign_keys(
        table: str, row_counts: DataFrame, **foreign_keys: Column
    ) -> DataFrame:
        key_values = row_counts.select(
            "count", *[key.alias(target) for target, key in foreign_keys.items()]
        )
        unpivoted = key_values.unpivot("count", None, "target", "key_value")
        return unpivoted.withColumn("table", F.lit(table))

    date_key = F.col("usage_date").cast("string")
    capacity_id = F.col("capacity_id")
    for kind in CONSUMPTION_KINDS:
        yield unpivot_foreign_keys(
            kind.fact,
            model.consumption(kind)
            .groupBy("usage_date", *WORKSPACE_CAPACITY_KEY, "operation_name")
            .count(),
            date=date_key,
            workspace=capacity_workspace_key(),
            capacity=capacity_id,
            operation=name_key("operation_name"),
        )
    yield unpivot_foreign_keys(
        "billing",
        model.billing().withColumn("count", F.lit(1)),
        date=date_key,
        capacity_name=F.col("resource_name"),
        meter=F.col("meter_key"),
    )
    workspaces = model.raw["workspaces"].withColumn("count", F.lit(1))
    yield unpivot_foreign_keys("workspace", workspaces, capacity=capacity_id)


def _get_dimension_keys(model: LandedModel) -> DataFrame:
    """Return every `key_value` of each `target`, except the calendar, which is checked by range."""
    dimensions = {
        "workspace": model.workspaces.select(capacity_workspace_key()),
        "capacity": model.capacities.select("capacity_id"),
        "capacity_name": model.capacity_names,
        "operation": model.mapping.select("operation_key"),
        "meter": model.meters,
    }
    return union_by_name(
        keys.toDF("key_value").withColumn("target", F.lit(name))
        for name, keys in dimensions.items()
    )
