"""Fixtures specific to the training-data operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import get_physical_plan


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every intermediate table that the test writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def native(written_plans: list[str]) -> Iterator[None]:
    """Fail the test if a captured plan uses Python, a Cartesian product or a nested loop join."""
    yield
    forbidden_operators = (
        "Python",
        "Pandas",
        "Arrow",
        "CartesianProduct",
        "NestedLoopJoin",
    )
    assert not [
        name for name in forbidden_operators for plan in written_plans if name in plan
    ]
