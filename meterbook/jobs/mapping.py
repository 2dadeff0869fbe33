"""Build the operation-to-meter mapping from the provider's pages, and derive the meter dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.model.mapping import with_mapping_keys, parse_published_pairs
from meterbook.operators.merge import keep_latest, require_unique, upsert
from meterbook.sources.landing import RawSource, RawTables, open_raw
from meterbook.sources.tables import SchemaMode, SnapshotTable
from meterbook.sources.warehouse import Warehouse, open_warehouse


def extract_latest_published_pairs(pages: DataFrame) -> DataFrame:
    """Return distinct operation-meter pairs, with keys, from each page's latest non-null fetch."""
    order_columns = ["fetched_at", "page_id"]
    fetched_pages = pages.filter(F.col("html").isNotNull())
    latest_fetches = keep_latest(
        fetched_pages.select("url", *order_columns), ["url"], order_columns
    )
    return (
        parse_published_pairs(
            fetched_pages.join(latest_fetches, "page_id", "left_semi")
        )
        .drop("page_id")
        .distinct()
    )


def build_mapping(
    raw: RawTables, table: SnapshotTable, as_of: date | None = None
) -> None:
    """Write the published pairs, then upsert the manual overrides by operation key.

    Conflicting overrides for a key are rejected before anything is written. A run that fails
    between the two writes leaves only the published pairs; the next run reapplies the overrides.
    """
    overrides = with_mapping_keys(raw["meter_overrides"].distinct())
    require_unique(overrides, "operation_key")
    pages = raw["doc_pages"]
    if as_of is not None:
        pages = pages.filter(F.col("fetched_at").cast("date") <= as_of)
    table.overwrite(extract_latest_published_pairs(pages), SchemaMode.ADD)
    published_pairs = table.read().select(*overrides.columns)
    table.overwrite(upsert(published_pairs, overrides, "operation_key"), SchemaMode.ADD)


def build_mapping_and_meters(
    raw: RawTables, warehouse: Warehouse, as_of: date | None = None
) -> None:
    """Build the mapping from the pages fetched by `as_of`, then derive the meter dimension."""
    build_mapping(raw, warehouse.dimensions["mapping"], as_of)
    meters = warehouse.read("mapping").select("billing_meter", "meter_key").distinct()
    warehouse.dimensions["meters"].overwrite(meters, SchemaMode.ADD)


def mapping_build(
    spark: SparkSession, source: RawSource, *, target: str | None = None
) -> DataFrame:
    """Build the mapping from the provider's pages and the overrides, and return it."""
    table = open_warehouse(spark, target).dimensions["mapping"]
    build_mapping(open_raw(spark, source), table)
    return table.read()


def meter_build(
    spark: SparkSession, source: RawSource, *, target: str | None = None
) -> DataFrame:
    """Build the mapping and meter tables, and return the meters, one row per name variant."""
    warehouse = open_warehouse(spark, target)
    build_mapping_and_meters(open_raw(spark, source), warehouse)
    return warehouse.read("meters")
