"""Load the provider's cost API responses into typed, raw archive and latest-record tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.cells import get_cell_by_name
from meterbook.functions.dates import month_start
from meterbook.model.facts import with_keys_and_rate
from meterbook.operators.merge import keep_latest
from meterbook.scratch import cached, create_scratch_folder
from meterbook.sources.columns import normalize_column_names
from meterbook.sources.landing import RawSource, open_raw
from meterbook.sources.responses import (
    QUARANTINE_SCHEMA,
    TYPED_CELLS,
    fits_columns,
    extract_valid_rows,
    parse_responses,
    set_aside,
    build_typed_columns,
)
from meterbook.sources.tables import DatePartitionedTable, collect_distinct_dates
from meterbook.sources.warehouse import resolve_target_folder

_TYPED_COLUMNS = """
    response_id bigint, row_index int, usage_date date, resource_id string, meter string,
    resource_guid string, meter_sub_category string, currency string, unit_of_measure string,
    pre_tax_cost double, usage_quantity double, resource_name string, meter_key string,
    rate double, fetched_date date"""
_ARCHIVE_COLUMNS = "response_id bigint, row_index int, batch_month date"
_COST_RECORD_COLUMNS = """
    usage_date date, resource_id string, meter string, resource_guid string,
    meter_sub_category string, pre_tax_cost double, usage_quantity double, rate double,
    response_id bigint, fetched_at timestamp_ntz, row_index int"""

_MERGE_KEY = ("usage_date", "resource_id", "meter", "resource_guid")
_RECENCY_COLUMNS = ("fetched_at", "response_id", "row_index")


class ResponseTables:
    """The tables loaded from cost responses, each in a subfolder of `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.typed = DatePartitionedTable(
            spark, f"{folder}/response_rows", _TYPED_COLUMNS, "fetched_date"
        )
        self.set_aside = DatePartitionedTable(
            spark, f"{folder}/set_aside", QUARANTINE_SCHEMA, "fetched_date"
        )
        self.archive = DatePartitionedTable(
            spark, f"{folder}/archive", _ARCHIVE_COLUMNS, "batch_month"
        )
        self.figures = DatePartitionedTable(
            spark, f"{folder}/newest_figures", _COST_RECORD_COLUMNS
        )


def ingest_responses(responses: DataFrame, tables: ResponseTables) -> None:
    """Append typed rows from new responses, and quarantine the data that cannot be loaded.

    Columns added by the API are stored as strings. Each table skips the responses it already
    contains, so the next run completes one that failed between the two writes.
    """
    fetched_date = F.col("fetched_at").cast("date").alias("fetched_date")
    with cached(
        parse_responses(_filter_new_responses(responses, tables.typed, fetched_date))
    ) as parsed_df:
        tables.set_aside.append(
            _filter_new_responses(
                set_aside(parsed_df), tables.set_aside, F.col("fetched_date")
            )
        )
        typed_df = extract_valid_rows(parsed_df).select(
            "response_id",
            "row_index",
            *build_typed_columns(),
            *_text_columns(parsed_df, tables.typed, skip=TYPED_CELLS),
            fetched_date,
        )
        tables.typed.append(with_keys_and_rate(typed_df))


def archive_responses(responses: DataFrame, archive: DatePartitionedTable) -> None:
    """Append new responses to the archive in monthly batches, storing every cell as a string.

    The schema can evolve with each batch without rewriting earlier ones. Column metadata records
    the `source_name` and the `first_month` in which the column appeared.
    """
    new_responses = _filter_new_responses(responses, archive, month_start("fetched_at"))
    for month, batch in stage_monthly_batches(new_responses).items():
        with cached(parse_responses(batch)) as parsed_df:
            string_columns = _text_columns(
                parsed_df, archive, first_month=month.isoformat()
            )
            valid_df = extract_valid_rows(parsed_df).withColumn(
                "batch_month", F.lit(month)
            )
            archive.append(valid_df.select(*archive.declared.names, *string_columns))


def upsert_cost_records(
    parsed_df: DataFrame, table: DatePartitionedTable
) -> list[date]:
    """Upsert parsed responses, keeping the latest record for each date, resource and meter.

    Existing and incoming records are deduplicated by fetch time, so batches can arrive out of
    order or be replayed. Only the partitions in the batch are overwritten, and their dates are
    returned.
    """
    incoming_df = extract_valid_rows(parsed_df).select(
        *_RECENCY_COLUMNS, *build_typed_columns()
    )
    incoming_df = with_keys_and_rate(incoming_df).select(*table.declared.names)
    with cached(incoming_df) as batch:
        affected_days = collect_distinct_dates(batch)
        if affected_days:
            valid_df = batch.dropna(subset=["usage_date", "resource_id"])
            combined_df = table.read_days(affected_days).unionByName(valid_df)
            table.replace_days(
                affected_days, keep_latest(combined_df, _MERGE_KEY, _RECENCY_COLUMNS)
            )
    return affected_days


def filter_fetched_since(responses: DataFrame, since: date | None) -> DataFrame:
    """Return the responses fetched on or after `since`, or all responses if it is None."""
    return (
        responses
        if since is None
        else responses.filter(F.col("fetched_at").cast("date") >= since)
    )


def stage_monthly_batches(responses: DataFrame) -> dict[date, DataFrame]:
    """Split responses into one batch per fetch month, oldest first.

    The staging table is partitioned by month, so each batch reads only its own response bodies.
    """
    spark = responses.sparkSession
    path = f"{create_scratch_folder(spark, 'months')}/responses"
    staging_table = DatePartitionedTable(spark, path, "month_start date", "month_start")
    months = staging_table.append(responses.select("*", month_start("fetched_at")))
    return {
        month: staging_table.read_days([month]).drop("month_start") for month in months
    }


def billing_response_ingest(
    spark: SparkSession, source: RawSource, *, target: str | None = None
) -> DataFrame:
    """Load the landed cost responses as typed billing rows with keys and rate, and return them."""
    tables = ResponseTables(spark, resolve_target_folder(spark, target))
    ingest_responses(open_raw(spark, source)["billing_responses"], tables)
    return tables.typed.read().select(*tables.typed.declared.names).drop("fetched_date")


def billing_schema_evolution(
    spark: SparkSession, source: RawSource, *, target: str | None = None
) -> DataFrame:
    """Archive responses by month, and report each column's first month and non-null/null counts."""
    archive = ResponseTables(spark, resolve_target_folder(spark, target)).archive
    archive_responses(open_raw(spark, source)["billing_responses"], archive)
    profiles = [
        F.struct(
            F.lit(field.metadata["source_name"]),
            F.lit(field.metadata["first_month"]),
            F.count(field.name),
            F.count("*") - F.count(field.name),
        )
        for field in archive.schema()
        if "source_name" in field.metadata
    ]
    profile_schema = "struct<column_name string, first_month date, filled_rows bigint, null_rows bigint>"
    profiles_df = archive.read().agg(F.count("*"), F.array(*profiles).alias("profiles"))
    return profiles_df.select(
        F.inline(F.col("profiles").cast(f"array<{profile_schema}>"))
    )


def billing_restatement_merge(
    spark: SparkSession, source: RawSource, *, target: str | None = None
) -> DataFrame:
    """Upsert the responses in monthly batches, and return the latest cost records.

    The oldest batch is replayed last to simulate a late redelivery; newer records take precedence.
    """
    table = ResponseTables(spark, resolve_target_folder(spark, target)).figures
    batches = list(
        stage_monthly_batches(open_raw(spark, source)["billing_responses"]).values()
    )
    for batch in batches + batches[:1]:
        upsert_cost_records(parse_responses(batch), table)
    return table.read().drop("row_index")


def _filter_new_responses(
    responses: DataFrame, table: DatePartitionedTable, partition_date: Column
) -> DataFrame:
    """Return the responses not yet in the table, scanning only their `partition_date` partitions."""
    if not table.exists():
        return responses
    existing_df = table.read_days(
        collect_distinct_dates(responses.select(partition_date.alias("day")), "day")
    )
    return responses.join(
        existing_df.select("response_id").distinct(), "response_id", "left_anti"
    )


def _text_columns(
    parsed_df: DataFrame,
    table: DatePartitionedTable,
    skip: Collection[str] = (),
    **metadata: str,
) -> list[Column]:
    """Build a string column for each source column, reusing the table's existing column names."""
    names_df = (
        parsed_df.filter(F.exists("rows", fits_columns))
        .select(F.explode("names"))
        .distinct()
    )
    source_names = sorted(
        name for (name,) in names_df.dropna().collect() if name not in skip
    )
    schema = table.schema()
    name_mapping = {
        f.metadata["source_name"]: f.name for f in schema if "source_name" in f.metadata
    }
    name_mapping |= normalize_column_names(
        [name for name in source_names if name not in name_mapping], taken=schema.names
    )
    return [
        get_cell_by_name(n).alias(
            name_mapping[n], metadata={"source_name": n, **metadata}
        )
        for n in source_names
    ]
