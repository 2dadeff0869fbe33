"""Fault tolerance of jobs when each read task fails once midway, simulating executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from meterbook.jobs.facts import billing_ingest
from meterbook.jobs.faults import billing_line_faults
from meterbook.jobs.history import workspace_history
from meterbook.plain_sql import LIBRARY_FOLDER, load_statements
from meterbook.plans.insights import item_cost_concentration
from meterbook.sources.landing import Landing
from tests.comparing import assert_matches_sql


def inject_task_failure(df: DataFrame) -> DataFrame:
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("this task's executor is gone")

    return df.mapInArrow(fail_on_first_attempt, df.schema)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (billing_ingest, "cost_lines"),
        (billing_line_faults, "cost_lines"),
        (workspace_history, "snapshot_rows"),
        (item_cost_concentration, "usage_records"),
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, awkward, job, table):
    landing = Landing(spark, awkward)
    result = job(spark, {**landing, table: inject_task_failure(landing[table])})
    assert_matches_sql(result, load_statements(LIBRARY_FOLDER)[job.__name__], awkward)
