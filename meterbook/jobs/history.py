"""SCD Type 2 workspace history, preserving the changes lost when the workspace table is overwritten."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterbook.functions.dates import timestamp_ntz_literal
from meterbook.model.star import WORKSPACE_CAPACITY_KEY
from meterbook.operators.joins import attach, union_by_name
from meterbook.operators.merge import keep_latest
from meterbook.operators.ordering import add_run_ids, add_global_row_number
from meterbook.sources.exports import (
    WORKSPACE_STRING_COLUMNS,
    WORKSPACES,
    filter_exports,
    get_latest_timestamp,
    records,
    build_string_columns,
)
from meterbook.sources.landing import RawSource, open_raw
from meterbook.sources.tables import SnapshotTable
from meterbook.sources.warehouse import resolve_target_folder

_TRACKED_COLUMNS = ("workspace_name", "provision_state")
_HISTORY_COLUMNS = """
    workspace_id string, capacity_id string, valid_from timestamp_ntz, valid_to timestamp_ntz,
    workspace_name string, provision_state string"""
_MERGED_COLUMNS = "taken_at timestamp_ntz, row_count bigint"


def history_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the history table under `folder`. Current versions have a null `valid_to`."""
    return SnapshotTable(spark, f"{folder}/workspace_history", _HISTORY_COLUMNS)


def merge_exports(exports: DataFrame, history: SnapshotTable) -> None:
    """Merge unprocessed workspace exports into the history, closing and opening versions.

    If an export arrives late or gains rows, the history is rebuilt from its timestamp onward, so
    `exports` must also include all newer exports. Merging an already processed export is a no-op.
    """
    merge_log = SnapshotTable(history.spark, f"{history.path}_exports", _MERGED_COLUMNS)
    merged_counts = merge_log.read()
    incoming_counts = exports.groupBy("taken_at").agg(F.count("*").alias("row_count"))
    since = incoming_counts.subtract(merged_counts).agg(F.min("taken_at")).first()[0]
    if since is None:
        return
    in_rebuild_range = F.col("taken_at") >= timestamp_ntz_literal(since)
    if missing_timestamp := get_latest_timestamp(
        merged_counts.filter(in_rebuild_range).join(
            incoming_counts, "taken_at", "left_anti"
        )
    ):
        raise ValueError(
            f"the export of {since} cannot be merged without that of {missing_timestamp}"
        )
    history.overwrite(
        _rebuild_history_since(
            timestamp_ntz_literal(since),
            history.read(),
            exports.filter(in_rebuild_range),
        )
    )
    merge_log.overwrite(
        merged_counts.filter(~in_rebuild_range).union(
            incoming_counts.filter(in_rebuild_range)
        )
    )


def _rebuild_history_since(
    since: Column, history: DataFrame, exports: DataFrame
) -> DataFrame:
    """Roll the history back to its state before `since`, then apply `exports`.

    A version is closed by the first export in which the workspace is absent from that capacity or
    has a different name or state. Open versions are treated as export number 0, so any number of
    exports can be merged in one pass.
    """
    prior_valid_to = F.when(F.col("valid_to") < since, F.col("valid_to"))
    prior_history = history.filter(F.col("valid_from") < since).withColumn(
        "valid_to", prior_valid_to
    )
    export_times = add_global_row_number(
        exports.select("taken_at").distinct(), ["taken_at"], "export"
    )

    workspaces = records(exports).select(
        "row_id", "taken_at", *build_string_columns(WORKSPACE_STRING_COLUMNS)
    )
    workspaces = keep_latest(
        workspaces.dropna(subset=["workspace_id"]),
        [*WORKSPACE_CAPACITY_KEY, "taken_at"],
        order=["row_id"],
    )
    snapshots = union_by_name(
        [
            prior_history.filter(F.col("valid_to").isNull()).withColumn(
                "export", F.lit(0)
            ),
            attach(workspaces, export_times, ["taken_at"]).withColumnRenamed(
                "taken_at", "valid_from"
            ),
        ]
    )

    window = Window.partitionBy(*WORKSPACE_CAPACITY_KEY).orderBy("export")
    tracked_values = F.struct(*_TRACKED_COLUMNS)
    is_consecutive = F.col("export") == F.lag("export").over(window) + 1
    versions = (
        add_run_ids(
            snapshots,
            window,
            continues=is_consecutive
            & (tracked_values == F.lag(tracked_values).over(window)),
        )
        .groupBy(*WORKSPACE_CAPACITY_KEY, "run", *_TRACKED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            (F.max("export") + 1).alias("export"),
        )
    )
    versions = attach(
        versions, export_times.withColumnRenamed("taken_at", "valid_to"), ["export"]
    )
    closed_versions = prior_history.filter(F.col("valid_to").isNotNull())
    return closed_versions.unionByName(versions.select(*prior_history.columns))


def workspace_history(
    spark: SparkSession, source: RawSource, *, target: str | None = None
) -> DataFrame:
    """Build and return each workspace's capacity, name and state history, with validity periods.

    The earlier exports are loaded first, then the latest is merged incrementally, as future
    exports will be.
    """
    history = history_table(spark, resolve_target_folder(spark, target))
    exports = filter_exports(open_raw(spark, source)["snapshot_rows"], WORKSPACES)
    merge_exports(
        exports.filter(
            F.col("taken_at") < timestamp_ntz_literal(get_latest_timestamp(exports))
        ),
        history,
    )
    merge_exports(exports, history)
    return history.read()
