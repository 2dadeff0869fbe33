"""Plain Parquet tables with crash-safe writes that never lose or duplicate rows.

Spark's overwrite mode deletes a table before writing the new data. Here Spark writes to a staging
folder instead, and the completed files are committed by renaming:

    usage/usage_date=2025-01-19/part-00000.parquet    table data, readable by any Parquet reader
    usage/_table.json                                 metadata: schema and last streaming batch ID
    usage/_switching/                                 a completed write that is being committed
    usage/_unused/                                    incomplete writes and replaced files

The next job to open a table completes any interrupted commit, so only one job at a time should
use a table. A DataFrame can no longer be read once its underlying files have been replaced.
"""

import json
import uuid
from collections.abc import Collection
from datetime import date
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterbook.folders import Folder
from meterbook.sources.catalog import register_external_table

_EMPTY_SCHEMA = "struct<>"
_NOTES = "_table.json"
_NAMES = "_names"
_SWITCHING = "_switching"
_UNUSED = "_unused"

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SchemaMismatchError(ValueError):
    """Column names or types do not match a table's stored or declared schema."""


class SchemaMode(Enum):
    """The schema evolution policy for an overwrite."""

    KEEP = auto()
    ADD = auto()
    REPLACE = auto()


class StoredTable:
    """Base class for Parquet tables. An unwritten table reads as empty, with schema `columns`."""

    day_column: str | None = None

    def __init__(
        self, spark: SparkSession, path: str, columns: str = _EMPTY_SCHEMA
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.declared = StructType.fromDDL(columns)

    def exists(self) -> bool:
        return bool(self._notes())

    def is_switching(self) -> bool:
        """Check whether a commit is in progress or was interrupted."""
        return self._folder.has(_SWITCHING)

    def schema(self) -> StructType:
        metadata = self._notes()
        return StructType.fromJson(metadata["columns"]) if metadata else self.declared

    def read(self) -> DataFrame:
        return self._scan([self.path] if self.exists() else [])

    def has_batch(self, batch_id: int) -> bool:
        """Check whether a micro-batch is already committed, as it may be after a restart.

        Spark replays only the last batch. An earlier ID raises an error: the stream has lost its
        checkpoint, and continuing would skip some rows and duplicate others.
        """
        last_batch_id = self._notes().get("batch_id")
        if last_batch_id is not None and last_batch_id > batch_id:
            raise RuntimeError(
                f"{self.path} holds batch {last_batch_id}, which the checkpoint lacks"
            )
        return last_batch_id == batch_id

    def check_columns(self) -> None:
        """Raise unless every declared column is stored with its declared type."""
        missing = (
            _get_column_types(self.declared).items()
            - _get_column_types(self.schema()).items()
        )
        if missing:
            raise SchemaMismatchError(f"{self.path} lacks {sorted(missing)}")

    def register(self, name: str) -> None:
        """Register the table in the Spark catalog. Every later write refreshes the entry."""
        register_external_table(
            self.spark, name, self._folder, self.schema(), self.day_column
        )
        self._folder.write_text(f"{_NAMES}/{name}", "")

    def unused_folders(self) -> list[str]:
        """List folders of replaced or aborted writes for a retention job to delete between runs."""
        return [
            f"{self.path}/{_UNUSED}/{name}"
            for name in self._folder.names(f"{_UNUSED}/*")
        ]

    def _notes(self) -> dict:
        if self.is_switching():
            self._switch()
        return (
            json.loads(self._folder.read_text(_NOTES))
            if self._folder.has(_NOTES)
            else {}
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = self.schema()
        if not paths:
            # limit(0) tells the optimizer the relation is empty, so it can prune joins and scans.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def _stage(self, df: DataFrame, *partition_by: str) -> str:
        staging_dir = f"{_UNUSED}/{uuid.uuid4().hex}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.partitionBy(*partition_by).parquet(
            f"{self.path}/{staging_dir}/new", compression="zstd"
        )
        return staging_dir

    def _publish(
        self,
        staging_dir: str,
        replaced_entries: list[str],
        schema: StructType,
        batch_id: int | None,
    ) -> None:
        """Commit the staged files, replacing the files or partitions in `replaced_entries`."""
        previous_metadata = self._notes()
        last_batch_id = (
            previous_metadata.get("batch_id") if batch_id is None else batch_id
        )
        metadata = {"columns": schema.jsonValue(), "batch_id": last_batch_id}
        self._folder.write_text(f"{staging_dir}/new/{_NOTES}", json.dumps(metadata))
        obsolete_entries = (
            [*replaced_entries, _NOTES] if previous_metadata else replaced_entries
        )
        self._folder.write_text(
            f"{staging_dir}/old/_entries.json", json.dumps(obsolete_entries)
        )
        self._folder.move(staging_dir, _SWITCHING)
        self._switch()

    def _switch(self) -> None:
        """Run or resume the pending commit by moving old entries out and staged entries in."""
        folder = self._folder
        old_dir = f"{_SWITCHING}/old"
        new_dir = f"{_SWITCHING}/new"
        obsolete_entries = json.loads(folder.read_text(f"{old_dir}/_entries.json"))
        for name in sorted(set(obsolete_entries) - set(folder.names(f"{old_dir}/*"))):
            folder.move(name, f"{old_dir}/{name}")
        for name in folder.names(f"{new_dir}/*"):
            if folder.has(name):
                for file in folder.names(f"{new_dir}/{name}/*"):
                    folder.move(f"{new_dir}/{name}/{file}", f"{name}/{file}")
            else:
                folder.move(f"{new_dir}/{name}", name)
        self._update_names(
            StructType.fromJson(json.loads(folder.read_text(_NOTES))["columns"])
        )
        folder.move(_SWITCHING, f"{_UNUSED}/{uuid.uuid4().hex}")

    def _update_names(self, schema: StructType) -> list[str]:
        catalog_names = self._folder.names(f"{_NAMES}/*")
        for name in catalog_names:
            register_external_table(
                self.spark, name, self._folder, schema, self.day_column
            )
        return catalog_names


class SnapshotTable(StoredTable):
    """An unpartitioned table that is fully overwritten on each write."""

    def overwrite(self, df: DataFrame, columns: SchemaMode = SchemaMode.KEEP) -> None:
        stored_schema = self.schema()
        if columns is SchemaMode.KEEP:
            mismatches = (
                _get_column_types(df.schema).items()
                ^ _get_column_types(stored_schema).items()
            )
            if mismatches:
                raise SchemaMismatchError(
                    f"the rows differ from {self.path} in {sorted(mismatches)}"
                )
        if columns is not SchemaMode.REPLACE:
            empty_df = self.spark.createDataFrame(
                [], _merge_schemas(stored_schema, df.schema)
            ).limit(0)
            df = empty_df.unionByName(df, allowMissingColumns=True)
        self._publish(self._stage(df), self._folder.names("part-*"), df.schema, None)


class DatePartitionedTable(StoredTable):
    """A table partitioned by a date column, so operations touch only the partitions they need."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        day_column: str = "usage_date",
    ) -> None:
        super().__init__(spark, path, columns)
        self.day_column = day_column

    def days(self) -> list[date]:
        """Return the sorted partition dates, parsed from folder names without scanning data."""
        return _parse_partition_dates(self._day_folders().values())

    def last_day(self) -> date | None:
        """Return the latest partition date, using the catalog if the table is registered."""
        for name in self._update_names(self.schema()):
            partitions = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
            return max(
                _parse_partition_dates([folder for (folder,) in partitions]),
                default=None,
            )
        return max(self.days(), default=None)

    def read_days(self, days: Collection[date]) -> DataFrame:
        return self._scan(
            [f"{self.path}/{name}" for name in self._day_folders(days).values()]
        )

    def append(
        self, df: DataFrame, batch_id: int | None = None, gathered: bool = False
    ) -> list[date]:
        """Append rows and return their partition dates. New columns are null for existing rows.

        Set `gathered` if `df` is already partitioned by date, to avoid a shuffle.
        """
        return self._change([], df if gathered else self._gathered(df), batch_id)

    def replace_days(
        self,
        days: Collection[date],
        df: DataFrame,
        batch_id: int | None = None,
        gathered: bool = False,
    ) -> None:
        """Drop the partitions for `days` and `append` `df` in a single commit."""
        self._change(days, df if gathered else self._gathered(df), batch_id)

    def compact(
        self, max_writes: int = 1, among: Collection[date] | None = None
    ) -> list[date]:
        """Compact partitions with files from more than `max_writes` writes. Return their dates."""

        def count_writes(folder: str) -> int:
            """Count distinct writes using the write UUID in Spark's part-TASK-UUID file names."""
            return len(
                {file.split("-")[2] for file in self._folder.names(f"{folder}/part-*")}
            )

        days = [
            day
            for day, name in self._day_folders(among).items()
            if count_writes(name) > max_writes
        ]
        if days:
            self.replace_days(days, self.read_days(days))
        return days

    def _day_folders(
        self, days: Collection[date] | None = None
    ) -> dict[date | None, str]:
        names = self._folder.names(f"{self.day_column}=*") if self.exists() else []
        folders = {_parse_partition_date(name): name for name in names}
        return (
            folders
            if days is None
            else {day: folders[day] for day in days if day in folders}
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by date so small partitions get one file and large ones split across tasks."""
        return df.hint("rebalance", self.day_column)

    def _change(
        self, days: Collection[date], df: DataFrame, batch_id: int | None
    ) -> list[date]:
        schema = _merge_schemas(self.schema(), df.schema)
        replaced_partitions = list(self._day_folders(days).values()) if days else []
        staging_dir = self._stage(df, self.day_column)
        staged_partitions = self._folder.names(f"{staging_dir}/new/{self.day_column}=*")
        if staged_partitions or replaced_partitions or batch_id is not None:
            self._publish(staging_dir, replaced_partitions, schema, batch_id)
        return _parse_partition_dates(staged_partitions)


def list_tables(spark: SparkSession, folder: str) -> list[StoredTable]:
    """List the tables directly under `folder`, as `DatePartitionedTable` if partitions exist."""
    parent, tables = Folder(spark, folder), []
    for name in filter(lambda name: parent.has(f"{name}/{_NOTES}"), parent.names("*")):
        path = f"{parent.path}/{name}"
        if partitions := parent.names(f"{name}/*=*"):
            tables.append(
                DatePartitionedTable(
                    spark, path, _EMPTY_SCHEMA, partitions[0].partition("=")[0]
                )
            )
        else:
            tables.append(SnapshotTable(spark, path))
    return tables


def collect_distinct_dates(df: DataFrame, column: str = "usage_date") -> list[date]:
    """Collect sorted distinct non-null dates. The date range, not row count, bounds the result."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def _parse_partition_dates(folders: Collection[str]) -> list[date]:
    return sorted(set(map(_parse_partition_date, folders)) - {None})


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _merge_schemas(
    stored_schema: StructType, incoming_schema: StructType
) -> StructType:
    stored_types = _get_column_types(stored_schema)
    for name, data_type in _get_column_types(incoming_schema).items():
        if stored_types.get(name, data_type) != data_type:
            raise SchemaMismatchError(
                f"column {name} is stored as {stored_types[name]}, not as {data_type}"
            )
    new_fields = [field for field in incoming_schema if field.name not in stored_types]
    return StructType(stored_schema.fields + new_fields).toNullable()
