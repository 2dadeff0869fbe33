"""Tests for stored tables: atomic writes, schema evolution and partition replacement."""

import tempfile
from datetime import date
from itertools import count
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from meterbook.folders import Folder
from meterbook.scratch import materialize, outcome, create_scratch_folder
from meterbook.sources.tables import (
    SchemaMode,
    DatePartitionedTable,
    SchemaMismatchError,
    SnapshotTable,
    StoredTable,
    list_tables,
)
from tests.comparing import get_final_plan, collect_sorted_rows
from tests.stopping import Stopped

FIRST, SECOND, THIRD = (date(2025, 1, day) for day in (1, 2, 3))


@pytest.fixture
def snapshot(spark, tmp_path) -> SnapshotTable:
    table = SnapshotTable(spark, f"{tmp_path}/snapshot", "id bigint")
    table.overwrite(spark.range(2))
    return table


@pytest.fixture
def dated(spark, tmp_path) -> DatePartitionedTable:
    table = DatePartitionedTable(spark, f"{tmp_path}/dated", "usage_date date, n int")
    table.append(make_dated_df(spark, (FIRST, 1), (SECOND, 2)))
    return table


def make_dated_df(spark, *rows):
    return spark.createDataFrame(rows, "usage_date date, n int")


def test_unwritten_table_is_empty_with_declared_schema(spark, tmp_path):
    table = DatePartitionedTable(spark, f"{tmp_path}/none", "usage_date date, n int")
    assert not table.exists() and table.last_day() is None
    assert table.read().dtypes == [("usage_date", "date"), ("n", "int")]
    table.register("never_written")
    assert sorted(spark.table("never_written").dtypes) == sorted(table.read().dtypes)
    assert spark.table("never_written").isEmpty() and table.read().isEmpty()


def test_failed_or_interrupted_overwrite_preserves_existing_data(spark, snapshot, stop):
    failing_df = spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(SparkRuntimeException):
        snapshot.overwrite(failing_df)
    stop.at("snapshot")
    with pytest.raises(Stopped):
        snapshot.overwrite(spark.range(5))
    assert collect_sorted_rows(snapshot.read()) == [(0,), (1,)]


def test_overwrite_can_read_from_target_table(spark, snapshot):
    snapshot.overwrite(snapshot.read().select((F.col("id") + 5).alias("id")))
    assert (
        collect_sorted_rows(snapshot.read())
        == collect_sorted_rows(spark.read.parquet(snapshot.path))
        == [(5,), (6,)]
    )


@pytest.mark.parametrize(
    "columns", [["id", "1 AS extra"], ["int(id) AS id"], ["1 AS other"]]
)
def test_overwrite_rejects_schema_mismatch_by_default(spark, snapshot, columns):
    with pytest.raises(SchemaMismatchError):
        snapshot.overwrite(spark.range(1).selectExpr(*columns))


def test_overwrite_can_add_or_replace_columns(spark, snapshot):
    new_schema_df = spark.range(1).selectExpr("'x' AS other")
    snapshot.overwrite(new_schema_df, SchemaMode.ADD)
    assert collect_sorted_rows(snapshot.read()) == [(None, "x")]
    snapshot.overwrite(new_schema_df, SchemaMode.REPLACE)
    assert snapshot.read().columns == ["other"]
    with pytest.raises(SchemaMismatchError, match="lacks"):
        snapshot.check_columns()


def test_append_adds_columns_without_rewriting_existing_files(spark, dated):
    original_files = set(dated.read().inputFiles())
    dated.append(
        make_dated_df(spark, (SECOND, 3), (None, 4)).withColumn("note", F.lit("new"))
    )
    expected = [
        (None, 4, "new"),
        (FIRST, 1, None),
        (SECOND, 2, None),
        (SECOND, 3, "new"),
    ]
    assert (
        collect_sorted_rows(dated.read())
        == collect_sorted_rows(StoredTable(spark, dated.path).read())
        == expected
    )
    assert original_files < set(dated.read().inputFiles())
    assert dated.last_day() == SECOND
    dated.register("grown")
    assert (
        collect_sorted_rows(spark.table("grown").select("usage_date", "n", "note"))
        == expected
    )
    assert dated.last_day() == SECOND


def test_catalog_and_path_reads_return_only_current_committed_data(spark, dated, stop):
    def read_and_check_consistency() -> list[tuple]:
        catalog_rows = collect_sorted_rows(spark.table("kept.current"))
        assert catalog_rows == collect_sorted_rows(
            spark.read.option("mergeSchema", True).parquet(dated.path)
        )
        return catalog_rows

    dated.register("kept.current")
    assert read_and_check_consistency() == [(1, FIRST), (2, SECOND)]
    other_writer = DatePartitionedTable(spark, dated.path, "usage_date date, n int")
    other_writer.replace_days([FIRST, SECOND], make_dated_df(spark, (SECOND, 5)))
    stop.at("dated")
    with pytest.raises(Stopped):
        dated.append(
            make_dated_df(spark, (THIRD, 3)).withColumn(
                "lost", F.lit("never switched in")
            )
        )
    assert read_and_check_consistency() == [(5, SECOND)]
    dated.append(make_dated_df(spark, (THIRD, 4)).withColumn("note", F.lit("new")))
    assert (
        read_and_check_consistency() == [(4, "new", THIRD), (5, None, SECOND)]
        and dated.last_day() == THIRD
    )


def test_register_rejects_name_used_by_another_table(spark, snapshot):
    spark.range(1).write.saveAsTable("someone_elses")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        snapshot.register("someone_elses")
    assert spark.table("someone_elses").count() == 1


@pytest.mark.parametrize("moves_allowed", range(7))
def test_commit_is_atomic_when_interrupted_at_any_move(
    spark, dated, monkeypatch, moves_allowed
):
    move_counter, original_move = count(), Folder.move

    def move_or_fail(*args) -> None:
        if next(move_counter) == moves_allowed:
            raise Stopped
        original_move(*args)

    monkeypatch.setattr(Folder, "move", move_or_fail)
    with pytest.raises(Stopped):
        dated.replace_days(
            [FIRST], make_dated_df(spark, (FIRST, 7), (SECOND, 8)), batch_id=0
        )
    committed_rows = [(FIRST, 7), (SECOND, 2), (SECOND, 8)]
    assert dated.has_batch(0) == (moves_allowed > 0)
    assert collect_sorted_rows(dated.read()) == (
        committed_rows if moves_allowed else [(FIRST, 1), (SECOND, 2)]
    )


def test_append_rejects_column_type_change(spark, dated):
    with pytest.raises(SchemaMismatchError, match="stored as int"):
        dated.append(make_dated_df(spark, (THIRD, 3)).withColumn("n", F.lit("three")))


def test_replace_days_clears_target_partitions_without_new_rows(spark, dated):
    dated.replace_days([SECOND, THIRD], make_dated_df(spark, (THIRD, 3)))
    assert collect_sorted_rows(dated.read()) == [(FIRST, 1), (THIRD, 3)]
    assert collect_sorted_rows(dated.read_days([SECOND, THIRD])) == [(THIRD, 3)]


def test_compact_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, tmp_path, dated
):
    for n in (3, 4):
        dated.append(make_dated_df(spark, (SECOND, n), (None, n)), batch_id=n)
    original_rows = collect_sorted_rows(dated.read())
    first_day_files = dated.read_days([FIRST]).inputFiles()
    (table,) = list_tables(spark, tmp_path)
    assert set(table.compact()) == {SECOND, None}
    assert (
        collect_sorted_rows(dated.read()) == original_rows
        and len(dated.read().inputFiles()) == 3
    )
    assert dated.read_days([FIRST]).inputFiles() == first_day_files
    assert dated.has_batch(4) and dated.compact() == []


def test_date_filter_prunes_partitions(dated):
    plan = get_final_plan(dated.read().filter(F.col("usage_date") == FIRST))
    assert "PartitionFilters: [isnotnull(usage_date" in plan


def test_write_without_batch_id_preserves_last_batch_id(spark, dated):
    assert not dated.has_batch(0)
    dated.append(make_dated_df(spark, (THIRD, 3)), batch_id=0)
    dated.append(make_dated_df(spark, (THIRD, 4)))
    assert dated.has_batch(0) and not dated.has_batch(1)


def test_has_batch_raises_after_stream_checkpoint_loss(spark, dated):
    dated.append(make_dated_df(spark, (THIRD, 3)), batch_id=5)
    with pytest.raises(RuntimeError, match="holds batch 5"):
        dated.has_batch(0)


def test_unused_folders_contain_exactly_the_stale_data_files(
    spark, tmp_path, snapshot, dated
):
    snapshot.overwrite(spark.range(3))
    dated.replace_days([SECOND], make_dated_df(spark, (SECOND, 5)))
    tables = list_tables(spark, tmp_path)
    live_files = {
        Path(urlparse(file).path)
        for table in tables
        for file in table.read().inputFiles()
    }
    folders = [Path(folder) for table in tables for folder in table.unused_folders()]
    unused_files = {file for folder in folders for file in folder.rglob("part-*")}
    assert unused_files and unused_files == set(tmp_path.rglob("part-*")) - live_files


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert urlparse(file).path.startswith(urlparse(checkpoint_dir).path)


def test_outcome_deletes_only_its_own_intermediate_files(spark, tmp_path):
    input_df = materialize(spark.range(3))
    intermediate_files = []

    @outcome
    def double_ids(df):
        intermediate_df = materialize(df.selectExpr("2 * id AS id"))
        intermediate_files.extend(
            Path(urlparse(file).path) for file in intermediate_df.inputFiles()
        )
        return intermediate_df

    assert (
        collect_sorted_rows(double_ids(input_df)) == [(0,), (2,), (4,)]
        and input_df.count() == 3
    )
    assert intermediate_files and not any(map(Path.exists, intermediate_files))
    Folder(spark, tmp_path).delete_temporary()
    assert tmp_path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "step")
