"""Register Parquet folders as external tables in the Spark catalog."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from meterbook.folders import Folder

# Table property recording the location and schema that a table was registered with.
_SOURCE_PROPERTY = "meterbook.made_from"


def register_external_table(
    spark: SparkSession,
    table_name: str,
    folder: Folder,
    schema: StructType,
    partition_column: str | None,
) -> None:
    """Create or refresh an external table over the folder's current files.

    An existing table is replaced only if this function created it, since dropping it then deletes
    no data. For any other table, Spark raises an error that it already exists.
    """
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    expected_source = f"{folder.location} ({columns_ddl})"
    current_source = _get_source_property(spark, table_name)
    if current_source != expected_source:
        if current_source:
            spark.sql(f"DROP TABLE {table_name}")
        elif schema_name := table_name.rpartition(".")[0]:
            parent_location = folder.location.rpartition("/")[0]
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION '{parent_location}/_schema'"
            )
        partition_clause = (
            f"PARTITIONED BY (`{partition_column}`)" if partition_column else ""
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {partition_clause}"
            f" LOCATION '{folder.location}' TBLPROPERTIES ('{_SOURCE_PROPERTY}' = '{expected_source}')"
        )
    if partition_column and folder.has(""):
        spark.sql(f"MSCK REPAIR TABLE {table_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(table_name)


def _get_source_property(spark: SparkSession, table_name: str) -> str | None:
    if not spark.catalog.tableExists(table_name):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()).get(
        _SOURCE_PROPERTY
    )
