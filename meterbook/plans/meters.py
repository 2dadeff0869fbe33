"""Reports on the operation-to-meter mapping: its entries, source pages, changes and gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.amounts import sum_columns
from meterbook.model.expansion import with_meter
from meterbook.model.facts import CONSUMPTION_KINDS
from meterbook.model.mapping import (
    PAGE_HEADINGS,
    select_min_meter_keys,
    parse_published_pairs,
)
from meterbook.model.star import LandedSource, Source, open_landed, open_model
from meterbook.operators.joins import attach, union_by_name
from meterbook.operators.nearest import add_nearest_match
from meterbook.operators.ordering import add_global_row_number
from meterbook.scratch import materialize
from meterbook.sources.pages import extract_table_cells, extract_table_records


def operation_meter_lookup(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Return each operation's resolved meter and whether it came from a manual override."""
    resolved = open_landed(spark, source).resolved_meters
    return resolved.select("operation_key", "meter_key", "overridden")


def html_table_cells(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Extract the text of every table cell from the fetched documentation pages."""
    return extract_table_cells(open_landed(spark, source).raw["doc_pages"])


def html_tables_union(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Union the rows of all tables in the fetched pages, mapping table headings to columns."""
    extra_headings = {
        "description": "description",
        "item_kind": "item",
        "operation_type": "type",
    }
    return extract_table_records(
        open_landed(spark, source).raw["doc_pages"], PAGE_HEADINGS | extra_headings
    )


def mapping_changes(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Find operations that were added, removed or remapped between consecutive fetches of a page."""
    pages = (
        open_landed(spark, source).raw["doc_pages"].filter(F.col("html").isNotNull())
    )

    # Avoid a window partitioned by url, which would skew if one page is fetched far more often.
    order_cols = ["url", "fetched_at", "page_id"]
    fetches = add_global_row_number(pages.select(*order_cols), order_cols, "position")
    next_position = (F.col("position") + 1).alias("position")
    previous_fetches = fetches.select(
        "url", next_position, F.col("page_id").alias("old")
    )
    page_versions = (
        fetches.join(previous_fetches, ["url", "position"])
        .select(
            "url", F.col("page_id").alias("later"), "old", F.col("page_id").alias("new")
        )
        .unpivot(["url", "later"], ["old", "new"], "side", "page_id")
    )

    old_meter = F.col("old_meter_key")
    new_meter = F.col("new_meter_key")
    meter_aggs = [
        F.min(F.when(F.col("side") == side, F.col("meter_key"))).alias(
            f"{side}_meter_key"
        )
        for side in ("old", "new")
    ]
    change_kind = (
        F.when(old_meter.isNull(), "added")
        .when(new_meter.isNull(), "removed")
        .otherwise("changed")
    )
    # Without the merge hint, Spark would estimate size from the compressed pages and broadcast
    # all their table rows.
    mappings = select_min_meter_keys(parse_published_pairs(pages), "page_id")
    return (
        attach(mappings, page_versions.hint("merge"), ["page_id"], "inner")
        .groupBy(F.col("later").alias("page_id"), "operation_key", "url")
        .agg(*meter_aggs)
        .filter(~old_meter.eqNullSafe(new_meter))
        .select(
            "page_id",
            "operation_key",
            "url",
            change_kind.alias("change_kind"),
            old_meter,
            new_meter,
        )
    )


def meter_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a meter for each unmapped operation by fuzzy matching against mapped operations.

    These are candidates for new overrides: start with a small `distance` and a large `row_count`.
    """
    model = open_model(spark, source)
    unmapped = materialize(
        union_by_name(
            model.consumption(kind).select("operation_name")
            for kind in CONSUMPTION_KINDS
        )
        .filter(F.col("operation_name").isNotNull())
        .groupBy("operation_name")
        .agg(F.count("*").alias("row_count"))
        .transform(lambda df: with_meter(model, df))
        .filter(F.col("meter_key").isNull())
        .groupBy("operation_key")
        .agg(*sum_columns("row_count"))
    )
    mapped = model.mapping.withColumnRenamed("operation_key", "nearest")
    matches = add_nearest_match(unmapped, "operation_key", mapped.select("nearest"))
    return attach(matches, mapped, ["nearest"]).withColumnRenamed(
        "nearest", "nearest_key"
    )
