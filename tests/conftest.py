"""Spark session and data fixtures shared by all tests."""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterbook.session import build_local_session, tune_session
from meterbook.sources.schemas import LANDING_SCHEMAS
from meterbook.sources.tables import StoredTable
from tests.awkward import generate_edge_case_tables
from tests.builders import write_landing_tables
from tests.stopping import WriteFailureInjector

_OUTCOME_KEY = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all cases of a `side_by_side` test concurrently in the first call; report each separately.

    On small tables Spark mostly plans and waits, so running cases serially leaves most cores idle.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _OUTCOME_KEY not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        with ThreadPoolExecutor(6) as pool:
            for case in (
                item for item in pyfuncitem.session.items if item.function is test_func
            ):
                available_args = pyfuncitem.funcargs | case.callspec.params
                kwargs = {
                    name: available_args[name]
                    for name in inspect.signature(test_func).parameters
                }
                case.stash[_OUTCOME_KEY] = pool.submit(test_func, **kwargs)
                # Run the first case alone so that Spark completes its lazy initialization.
                wait([pyfuncitem.stash[_OUTCOME_KEY]])
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Havana has a DST gap from 00:00 to 01:00 on 2025-03-09, which must not affect any result.
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    settings = {
        "spark.sql.session.timeZone": "America/Havana",
        "spark.master": "local[4, 2]",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    with build_local_session(cores=4, memory="6g", settings=settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def as_if_large(spark: SparkSession) -> SparkSession:
    """Return a session with low size thresholds, so Spark plans small tables as large ones."""
    session = tune_session(spark.newSession())
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.coalescePartitions.minPartitionSize": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "maxMetadataStringLength": "1000",
        "shuffle.partitions": "16",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture(scope="session")
def sample() -> Path:
    """A realistic set of delivered tables."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write small landing tables in which nearly every row is an edge case."""
    return write_landing_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def folders(
    sample: Path, awkward: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict:
    """Return the paths to the sample, edge-case and empty datasets, keyed by name."""
    empty = write_landing_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in LANDING_SCHEMAS}
    )
    return {"sample": sample, "awkward": awkward, "empty": empty}


@pytest.fixture
def stop(monkeypatch: pytest.MonkeyPatch) -> WriteFailureInjector:
    """Return an injector that fails the job under test at a chosen write."""
    injector = WriteFailureInjector()
    original_publish = StoredTable._publish

    def publish_with_failure_injection(table: StoredTable, *args) -> None:
        injector.before_write(table.path)
        original_publish(table, *args)

    monkeypatch.setattr(StoredTable, "_publish", publish_with_failure_injection)
    return injector
