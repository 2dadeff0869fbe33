"""Helpers for comparing Spark results with reference SQL and inspecting query execution."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from meterbook.sources.schemas import LANDING_SCHEMAS

# Map DuckDB type names to their Spark equivalents where they differ.
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the delivered tables of `folder` as views."""
    connection = duckdb.connect(config={"threads": 1})
    for name in LANDING_SCHEMAS:
        path = folder / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_row_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert multiset equality, with a float tolerance for differences in summation order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, folder: Path) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(statement)
        expected_types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as `explain` would print it."""
    return df._jdf.queryExecution().simpleString()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its physical plan, including adaptive execution changes."""
    df.collect()
    return get_physical_plan(df)


def get_max_broadcast_rows(df: DataFrame) -> int:
    """Execute the query and return the row count of its largest broadcast."""
    df.collect()
    nodes = _iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    broadcasts = [node for node in nodes if node.nodeName() == "BroadcastExchange"]
    return max(
        (node.metrics().apply("numOutputRows").value() for node in broadcasts),
        default=0,
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and count the shuffle records written by its Spark jobs."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(_count_stage_shuffled_rows(spark, stage_id) for stage_id in stage_ids)


def _count_stage_shuffled_rows(spark: SparkSession, stage_id: int) -> int:
    """Count the shuffle records written by a stage, or return 0 if it is no longer tracked.

    Long-running sessions quickly evict skipped stages, which write no shuffle data.
    """
    context = spark.sparkContext
    if context.statusTracker().getStageInfo(stage_id) is None:
        return 0
    return (
        context._jsc.sc().statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
    )


def _iter_plan_nodes(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(plan.plan())
    for index in range(plan.children().size()):
        yield from _iter_plan_nodes(plan.children().apply(index))


def _row_sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        (index, round(v, 6)) for index, v in enumerate(row) if isinstance(v, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
