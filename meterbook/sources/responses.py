"""Parse the provider's paginated cost API responses: JSON with a column list and row arrays."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.binding import let
from meterbook.functions.cells import as_date, as_number, get_cell_by_name
from meterbook.operators.partitioning import repartition_by_key

HTTP_OK = 200
USABLE_OUTCOMES = ("ok", "empty")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# String columns of a billing row, mapped to their names in the API response.
_STRING_COLUMNS = {
    "resource_id": "ResourceId",
    "meter": "Meter",
    "resource_guid": "ResourceGuid",
    "meter_sub_category": "MeterSubCategory",
    "currency": "Currency",
    "unit_of_measure": "UnitOfMeasure",
}
TYPED_CELLS = ("UsageDate", *_STRING_COLUMNS.values(), "PreTaxCost", "UsageQuantity")

QUARANTINE_SCHEMA = """
    response_id bigint, row_index int, reason string, cells array<string>, fetched_date date"""


def parse_responses(responses_df: DataFrame, cell_type: str = "string") -> DataFrame:
    """Parse each response, replacing its body with an `outcome` and the result columns.

    The outcome is 'refused', 'malformed', 'no_result', 'empty' or 'ok'. The last two are usable
    and populate `names`, `rows` and `next_link`. Non-array elements of `rows` become null.
    Casting cells to strings dominates the runtime, so use `cell_type='variant'` to only count them.
    """
    metadata_columns = [column for column in responses_df.columns if column != "body"]
    is_http_ok = F.col("http_status") == HTTP_OK

    # A generator blocks predicate pushdown, so downstream filters do not parse the body again.
    parsed_body = F.when(is_http_ok & _is_well_formed(), _parse_result(cell_type))
    exploded_df = repartition_by_key(responses_df, "response_id").select(
        *metadata_columns, F.explode(F.array(parsed_body))
    )
    parsed_df = exploded_df.select(
        *metadata_columns, F.isnotnull("col").alias("well_formed"), "col.*"
    )

    has_result = (
        F.col("well_formed") & F.col("names").isNotNull() & F.col("rows").isNotNull()
    )
    outcome = (
        F.when(~is_http_ok, "refused")
        .when(~F.col("well_formed"), "malformed")
        .when(~has_result, "no_result")
        .when(F.size("rows") == 0, "empty")
        .otherwise("ok")
    )
    result_columns = [
        F.when(has_result, F.col(name)).alias(name)
        for name in ("names", "rows", "next_link")
    ]
    return parsed_df.select(
        *metadata_columns, outcome.alias("outcome"), *result_columns
    )


def is_usable() -> Column:
    """Check whether a parsed response contains a result, even an empty one."""
    return F.col("outcome").isin(*USABLE_OUTCOMES)


def fits_columns(cells: Column | str) -> Column:
    """Check whether a row of a usable response has exactly one cell per column."""
    return F.array_size(cells).eqNullSafe(F.array_size("names"))


def extract_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Explode usable responses into valid-length rows with `row_index`, `names` and `cells`."""
    rows_df = parsed_df.select(
        "*", F.posexplode("rows").alias("row_index", "cells")
    ).drop("rows")
    return rows_df.filter(fits_columns("cells"))


def set_aside(parsed_df: DataFrame) -> DataFrame:
    """Return invalid rows and unusable responses (null `row_index`) with a quarantine `reason`."""
    rows_df = parsed_df.select(
        "*", F.posexplode_outer("rows").alias("row_index", "cells")
    ).drop("rows")
    has_wrong_length = F.col("row_index").isNotNull() & ~fits_columns("cells")
    return rows_df.filter(~is_usable() | has_wrong_length).select(
        "response_id",
        "row_index",
        F.when(has_wrong_length, "wrong_length")
        .otherwise(F.col("outcome"))
        .alias("reason"),
        "cells",
        F.col("fetched_at").cast("date").alias("fetched_date"),
    )


def build_typed_columns() -> list[Column]:
    """Build billing columns for `extract_valid_rows` output. Invalid or missing cells are null."""
    return [
        as_date(get_cell_by_name("UsageDate")).alias("usage_date"),
        *[
            get_cell_by_name(source).alias(target)
            for target, source in _STRING_COLUMNS.items()
        ],
        as_number(get_cell_by_name("PreTaxCost")).alias("pre_tax_cost"),
        as_number(get_cell_by_name("UsageQuantity")).alias("usage_quantity"),
    ]


def _is_well_formed() -> Column:
    """Validate the JSON body by appending a sentinel, since Spark ignores trailing content."""
    sentinel = F.xxhash64("body").cast("string")
    wrapped_body = F.concat(F.lit("["), "body", F.lit(","), sentinel, F.lit("]"))
    return (
        F.get(F.from_json(wrapped_body, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel
    )


def _parse_result(cell_type: str) -> Column:
    """Parse a well-formed body into `names`, `rows` and `next_link`, each null if unusable.

    Rows are parsed as variants to distinguish arrays from other values. A variant cannot hold an
    object with duplicate keys, so if any row contains one, all rows are parsed as strings instead.
    """
    array_type = f"array<{cell_type}>"

    def parse_body(row_type: str, to_cells: Callable[[Column], Column]) -> Column:
        fields_ddl = (
            f"columns: array<string>, rows: array<{row_type}>, nextLink: string"
        )
        properties = F.from_json("body", f"properties struct<{fields_ddl}>")[
            "properties"
        ]
        return let(
            properties,
            lambda props: F.struct(
                F.transform(props["columns"], _parse_column_name).alias("names"),
                F.transform(props["rows"], to_cells).alias("rows"),
                props["nextLink"].alias("next_link"),
            ),
        )

    string_fallback = parse_body(
        "string", lambda row: F.from_json(row, "array<string>").cast(array_type)
    )
    return let(
        parse_body("variant", lambda row: row.try_cast(array_type)),
        lambda parsed: F.when(parsed["rows"].isNull(), string_fallback).otherwise(
            parsed
        ),
    )


def _parse_column_name(column: Column) -> Column:
    return F.from_json(column, "name string")["name"]
