"""Feed status reports: next request periods, response audits and export schema drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.dates import midnight_text
from meterbook.functions.keys import dimension_name, unqualified
from meterbook.model.cadence import BILLING_LOAD_WINDOW
from meterbook.model.star import LandedSource, open_landed
from meterbook.operators.graphs import follow_chains
from meterbook.operators.joins import attach
from meterbook.scratch import materialize
from meterbook.sources.landing import filter_landed_by
from meterbook.sources.responses import fits_columns, is_usable, parse_responses

REQUEST_DAY = date(2025, 1, 20)


def billing_request_periods(
    spark: SparkSession, source: LandedSource, *, run_day: date = REQUEST_DAY
) -> DataFrame:
    """Return the billing period to request on `run_day` for each subscription in scope.

    The period starts after the watermark (`mark`), the latest date already loaded. Subscriptions
    lag by different amounts, so each has its own watermark. A subscription with no data yet uses
    the initial lookback and is flagged as `defaulted`.
    """
    model = open_landed(spark, source)
    landed_ledger = filter_landed_by(model.ledger(), run_day)
    watermarks = landed_ledger.groupBy("subscription_id").agg(
        F.max("usage_date").alias("last_held")
    )
    watermark = F.coalesce(
        "last_held", F.lit(BILLING_LOAD_WINDOW.default_mark(run_day))
    )
    scopes = model.raw["billing_scopes"].distinct()
    return scopes.join(watermarks, "subscription_id", "left").select(
        "subscription_id",
        watermark.alias("mark"),
        F.isnull("last_held").alias("defaulted"),
        midnight_text(F.date_add(watermark, 1)).alias("period_from"),
        midnight_text(F.lit(run_day)).alias("period_to"),
        (watermark < run_day).alias("has_work"),
    )


def billing_response_audit(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Report whether each landed cost response is loadable and, if so, its size and bad row count."""
    responses = open_landed(spark, source).raw["billing_responses"]
    return parse_responses(responses, cell_type="variant").select(
        "response_id",
        "outcome",
        F.array_size("names").alias("column_count"),
        F.array_size("rows").alias("row_count"),
        F.array_size(F.filter("rows", lambda row: ~fits_columns(row))).alias(
            "bad_rows"
        ),
        "next_link",
    )


def billing_page_chains(spark: SparkSession, source: LandedSource) -> DataFrame:
    """Follow each billing request's pagination links and report whether it reached the last page.

    A chain is not `complete` if a continuation link has no usable response or forms a cycle.
    When a link has multiple responses, the one with the lowest id is followed.
    """
    pages = materialize(
        parse_responses(
            open_landed(spark, source).raw["billing_responses"], cell_type="variant"
        )
        .filter(is_usable())
        .select(
            "response_id",
            "request_link",
            "next_link",
            F.size("rows").alias("row_count"),
        )
    )
    successors = (
        pages.filter(F.col("request_link").isNotNull())
        .groupBy(F.col("request_link").alias("next_link"))
        .agg(F.min("response_id").alias("successor"))
    )
    node = F.col("response_id").alias("node")
    weight = F.col("row_count").cast("bigint").alias("weight")
    chains = follow_chains(
        attach(pages, successors, ["next_link"]).select(node, "successor", weight)
    )

    first_pages = pages.filter(F.col("request_link").isNull()).select(node)
    completion_flags = pages.select("response_id", F.isnull("next_link")).toDF(
        "last", "complete"
    )
    return attach(
        chains.join(first_pages, "node"), completion_flags, ["last"], "inner"
    ).select(
        F.col("node").alias("first_response_id"),
        F.col("last").alias("last_response_id"),
        F.col("length").alias("page_count"),
        F.col("weight").alias("row_count"),
        "complete",
    )


def snapshot_column_names(spark: SparkSession, source: LandedSource) -> DataFrame:
    """List every export header with its normalized names and when it was first and last seen."""
    rows = open_landed(spark, source).raw["snapshot_rows"]
    headers = (
        rows.withColumn("header", F.explode(F.array_distinct("headers")))
        .filter(F.col("header").isNotNull())
        .groupBy("entity", "header")
        .agg(
            F.min("taken_at").alias("first_seen"),
            F.max("taken_at").alias("last_seen"),
            F.count("*").alias("row_count"),
        )
    )
    latest_snapshots = rows.groupBy("entity").agg(F.max("taken_at").alias("newest"))
    return attach(headers, latest_snapshots, ["entity"], "inner").select(
        "entity",
        "header",
        unqualified("header").alias("fact_name"),
        dimension_name("header").alias("dimension_name"),
        "first_seen",
        "last_seen",
        "row_count",
        (F.col("last_seen") == F.col("newest")).alias("in_latest"),
    )
