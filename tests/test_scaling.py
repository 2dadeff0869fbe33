"""Physical plan checks for when no table is small enough to broadcast."""

import re

import pytest

from meterbook.plain_sql import LIBRARY_FOLDER, load_statements
from meterbook.plans.catalog import REPORTS
from meterbook.plans.costs import item_cost
from tests.comparing import assert_matches_sql, get_final_plan, get_physical_plan

UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "HashJoin", "EvalPython")


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_unscalable_operators_and_single_partition_sorts(
    as_if_large, awkward, name
):
    plan = get_physical_plan(REPORTS[name](as_if_large, awkward))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "name", ["item_cost", "measure_in_any_context", "mapping_changes"]
)
def test_joins_can_still_spill_after_adaptive_execution(as_if_large, awkward, name):
    plan = get_final_plan(REPORTS[name](as_if_large, awkward))
    assert "SortMergeJoin" in plan and "HashJoin" not in plan


def test_item_cost_prunes_columns_and_pushes_down_filters(as_if_large, awkward):
    plan = get_physical_plan(item_cost(as_if_large, awkward))
    assert "item_name" not in plan and "landed_at" not in plan and "owners" not in plan
    assert "EqualTo(resource_type,p.compute/capacities)" in plan
    assert "GreaterThanOrEqual(usage_date,20250101)" in plan


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "name", ["cost_by_capacity", "item_cost_concentration", "mapping_changes"]
)
def test_results_match_reference_sql_with_many_small_partitions(
    as_if_large, sample, name
):
    statement = load_statements(LIBRARY_FOLDER)[name]
    assert_matches_sql(REPORTS[name](as_if_large, sample), statement, sample)
