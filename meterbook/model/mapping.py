"""Map operations to their billing meters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.keys import as_billed, name_key
from meterbook.sources.pages import extract_table_records

# Maps each column name to its table heading in the provider's documentation pages.
PAGE_HEADINGS = {"operation_name": "operation", "billing_meter": "billing_meter"}


def with_mapping_keys(pairs: DataFrame) -> DataFrame:
    """Add `operation_key` and `meter_key` to pairs of `operation_name` and `billing_meter`."""
    return pairs.withColumns(
        {
            "operation_key": name_key("operation_name"),
            "meter_key": name_key("billing_meter"),
        }
    )


def with_published_keys(pairs: DataFrame) -> DataFrame:
    """Normalize the provider's documented meter names to match billing, then add join keys."""
    return with_mapping_keys(
        pairs.withColumn("billing_meter", as_billed("billing_meter"))
    )


def parse_published_pairs(pages: DataFrame) -> DataFrame:
    """Parse each table row into an operation-meter pair with its join keys and `page_id`."""
    return with_published_keys(
        extract_table_records(pages, PAGE_HEADINGS).drop("table_index", "row_index")
    )


def select_min_meter_keys(pairs: DataFrame, *group_cols: str) -> DataFrame:
    """Return the minimum non-null, non-empty `meter_key` per `group_cols` and `operation_key`."""
    min_meter_key = F.min(F.nullif(F.col("meter_key"), F.lit(""))).alias("meter_key")
    deduplicated = pairs.groupBy(*group_cols, "operation_key").agg(min_meter_key)
    return deduplicated.dropna(subset=["operation_key", "meter_key"])


def get_candidate_pairs(meter_list: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return each operation's keyed override pairs, falling back to its published pairs."""
    override_pairs = with_mapping_keys(overrides.dropna())
    published_pairs = with_published_keys(meter_list.dropna())
    return override_pairs.unionByName(
        published_pairs.join(override_pairs, "operation_key", "left_anti")
    )


def resolve_meters(meter_list: DataFrame, overrides: DataFrame) -> DataFrame:
    """Resolve each `operation_key` in either input to a single billing meter.

    Overrides take precedence over the published list, and ties are broken by minimum meter key, so
    no operation is billed twice. `published_meter_key` holds the published meter, if there is one.
    """
    published_pairs = with_published_keys(meter_list.dropna()).withColumnRenamed(
        "meter_key", "listed"
    )
    override_pairs = with_mapping_keys(overrides.dropna()).withColumnRenamed(
        "meter_key", "corrected"
    )
    return (
        published_pairs.unionByName(override_pairs, allowMissingColumns=True)
        .groupBy("operation_key")
        .agg(
            F.coalesce(F.min("corrected"), F.min("listed")).alias("meter_key"),
            F.min("corrected").isNotNull().alias("overridden"),
            F.min("listed").alias("published_meter_key"),
        )
    )
