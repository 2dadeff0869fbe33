"""The eight warehouse tables, written by the load jobs and read by the cost model."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterbook.periods import Period
from meterbook.scratch import create_scratch_folder
from meterbook.sources.schemas import WAREHOUSE_SCHEMAS
from meterbook.sources.tables import (
    DatePartitionedTable,
    SchemaMismatchError,
    SnapshotTable,
    StoredTable,
)

FACTS = ("billing", "usage", "storage")
DIMENSIONS = ("capacities", "workspaces", "calendar", "mapping", "meters")
PREVIEW_ROWS = 1000


class Warehouse:
    """Three fact tables and five dimensions, each in a subfolder of `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.facts = {
            n: DatePartitionedTable(spark, f"{folder}/{n}", WAREHOUSE_SCHEMAS[n])
            for n in FACTS
        }
        self.dimensions = {
            n: SnapshotTable(spark, f"{folder}/{n}", WAREHOUSE_SCHEMAS[n])
            for n in DIMENSIONS
        }
        self.tables: dict[str, StoredTable] = {**self.facts, **self.dimensions}
        self.schema: str | None = None

    def read(self, name: str) -> DataFrame:
        """Read a table, through the catalog if `register` has been called."""
        if self.schema is None:
            return self.tables[name].read()
        return self.spark.table(f"{self.schema}.{name}")

    def read_period(self, fact_name: str, period: Period) -> DataFrame:
        """Read a fact table's partitions in `period` without listing files in other partitions."""
        if self.schema is None:
            return self.facts[fact_name].read_days(period.days())
        return self.read(fact_name).filter(period.covers())

    def preview(self, name: str) -> DataFrame:
        """Return up to `PREVIEW_ROWS` rows of a table for inspection."""
        return self.read(name).limit(PREVIEW_ROWS)

    def check_columns(self) -> None:
        """Raise on a pending commit, a missing dimension or a mismatch with a declared schema.

        A fact table with no data loaded yet is treated as empty.
        """
        if pending_tables := [
            name for name, table in self.tables.items() if table.is_switching()
        ]:
            raise RuntimeError(
                f"a job is changing {pending_tables}, or has stopped and must be rerun"
            )
        if missing_tables := [
            name for name, table in self.dimensions.items() if not table.exists()
        ]:
            raise SchemaMismatchError(
                f"{self.folder} lacks the tables {missing_tables}"
            )
        for table in self.tables.values():
            table.check_columns()

    def register(self, schema: str) -> None:
        """Register all tables as `schema.table` in the Spark catalog, refreshed on every write."""
        for name, table in self.tables.items():
            table.register(f"{schema}.{name}")
        self.schema = schema


def resolve_target_folder(spark: SparkSession, target: str | None) -> str:
    """Return `target`, or create a scratch folder for a trial run if it is None."""
    return create_scratch_folder(spark, "trial") if target is None else target


def generate_trial_schema_name() -> str:
    """Generate a unique schema name so a trial run's tables do not collide with another run's."""
    return f"meterbook_trial_{uuid.uuid4().hex}"


def open_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    """Open the warehouse at `target`, or an empty one in a scratch folder if it is None."""
    return Warehouse(spark, resolve_target_folder(spark, target))
