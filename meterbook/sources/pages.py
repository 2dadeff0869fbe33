"""Extract HTML tables from the provider's documentation pages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.cells import get_cell_by_name
from meterbook.functions.html import elements, plain_text, strip_comments_and_scripts
from meterbook.operators.partitioning import repartition_by_key

_CELL_TAG = "t[dh]"


def extract_table_cells(pages_df: DataFrame) -> DataFrame:
    """Return one row per cell with 0-based table, row and cell indexes. Skip unclosed tables."""
    table_keys = ["page_id", "table_index"]
    rows_df = _extract_tables(pages_df).select(
        *table_keys, F.posexplode("rows").alias("row_index", "row")
    )
    cells_df = rows_df.select(
        *table_keys,
        "row_index",
        F.posexplode(elements("row", _CELL_TAG)).alias("cell_index", "cell")
    )
    return cells_df.withColumn("cell_text", plain_text(F.col("cell"))).drop("cell")


def extract_table_records(
    pages_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Return the data rows of all tables, aligned by the headers in each table's first row.

    `column_mapping` maps each output column to its header, lowercased with '_' for spaces. A
    value is null if the table lacks the header or the row is too short. Headers are extracted
    before the rows are exploded, which avoids a join and its shuffle.
    """

    def normalize_header(cell: Column) -> Column:
        return F.replace(F.lower(plain_text(cell)), F.lit(" "), F.lit("_"))

    table_keys = ["page_id", "table_index"]
    headers = F.transform(elements(F.get("rows", 0), _CELL_TAG), normalize_header)
    rows_df = (
        _extract_tables(pages_df)
        .withColumn("names", headers)
        .select(
            *table_keys, "names", F.posexplode_outer("rows").alias("row_index", "row")
        )
        .withColumn("cells", elements("row", _CELL_TAG))
        .filter((F.col("row_index") > 0) & (F.size("cells") > 0))
    )
    text_columns = [
        plain_text(get_cell_by_name(header)).alias(target)
        for target, header in column_mapping.items()
    ]
    return rows_df.select(*table_keys, "row_index", *text_columns)


def _extract_tables(pages_df: DataFrame) -> DataFrame:
    exploded_tables = F.posexplode(
        elements(strip_comments_and_scripts("html"), "table")
    ).alias("table_index", "table")
    tables_df = repartition_by_key(pages_df, "page_id").select(
        "page_id", exploded_tables
    )
    return tables_df.select(
        "page_id", "table_index", elements("table", "tr").alias("rows")
    )
