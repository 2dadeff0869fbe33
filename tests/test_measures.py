"""Grouping and filter propagation across model relationships, checked with hand-computed values."""

from datetime import date

import pytest

from meterbook.model.measures import Total, evaluate
from meterbook.model.star import open_model
from meterbook.periods import Period
from meterbook.plans import bill, costs
from tests import builders as b
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Build a model with three workspaces and two capacities, alpha and beta.

    W1 and W2 use 1 and 2 hours on alpha. W3 uses 4 hours on alpha, then 8 after moving to beta.
    Alpha is billed 8 at rate 2 and 12 at rate 3. Beta is billed 4 at rate 1 and 100 for idle time.
    """
    folder = b.write_landing_tables(
        tmp_path_factory.mktemp("model"),
        capacities=[
            b.capacity(),
            b.capacity("C2", "beta", region_name="South", number_of_vcores=4),
        ],
        workspaces=[
            b.workspace(),
            b.workspace("W2"),
            b.workspace("W3", "C2", provision_state="Moved"),
        ],
        meter_list=[
            b.make_meter_mapping("Script Run", "Batch Units"),
            b.make_meter_mapping("Script Test", "Batch Units"),
        ],
        usage_records=[
            b.usage(),
            b.usage(workspace_id="W2", item_kind="Cube", sum_cu=2 * 3600.0),
            b.usage(workspace_id="W3", sum_cu=4 * 3600.0),
            b.usage(workspace_id="W3", capacity_id="C2", sum_cu=8 * 3600.0),
        ],
        cost_lines=[
            b.line(),
            b.line(meter_sub_category="Burst", pre_tax_cost=12.0),
            b.line(resource_id=b.make_resource_id("beta"), pre_tax_cost=4.0),
            b.line(
                resource_id=b.make_resource_id("beta"), meter="Idle", pre_tax_cost=100.0
            ),
        ],
    )
    return open_model(spark, folder)


CASES = {
    "readable names of meters and operations": (
        ["compute_cost", "billed_cost"],
        ["meters.billing_meter", "mapping.operation_name"],
        {},
        [
            ("Batch Units", "Script Run", 17.0, 24.0),
            ("Batch Units", "Script Test", None, 24.0),
            (None, None, None, 100.0),
        ],
    ),
    "the bill by its rate": (
        ["billed_cost"],
        ["billing.rate"],
        {},
        [(1.0, 4.0), (2.0, 8.0), (3.0, 12.0), (25.0, 100.0)],
    ),
    "the key of workspace and capacity": (
        ["compute_cost"],
        ["workspaces.capacity_workspace_key"],
        {},
        [("C1-W1", 3.0), ("C1-W2", 6.0), ("C2-W3", 8.0)],
    ),
    "grand totals": (
        ["compute_cost", "billed_cost", "storage_cost"],
        [],
        {},
        [(17.0, 124.0, None)],
    ),
    "the two routes to a capacity": (
        ["sum_cu", "recorded_cu", "compute_cost", "recorded_compute_cost"],
        ["capacities.capacity_name"],
        {},
        [
            ("alpha", 3 * 3600.0, 7 * 3600.0, 9.0, 21.0),
            ("beta", 8 * 3600.0, 8 * 3600.0, 8.0, 8.0),
            (None, 4 * 3600.0, None, None, None),
        ],
    ),
    "two workspaces select one bill and one capacity once": (
        ["billed_cost", "number_of_vcores"],
        ["workspaces.provision_state"],
        {},
        [("Active", 20.0, 1), ("Moved", 104.0, 4)],
    ),
    "two operations select one meter once": (
        ["billed_cost"],
        [],
        {"mapping.operation_key": lambda key: key.startswith("script")},
        [(24.0,)],
    ),
    "null selects what matches nothing": (
        ["billed_cost"],
        [],
        {"meters.meter_key": None},
        [(100.0,)],
    ),
    "a field of the bill prices all usage once per value": (
        ["compute_cost", "recorded_compute_cost", "billed_cost"],
        ["billing.meter_sub_category"],
        {},
        [("Compute", 14.0, 22.0, 112.0), ("Burst", 9.0, 21.0, 12.0)],
    ),
    "a calendar filter that no day passes": (
        ["compute_cost", "sum_cu"],
        [],
        {"calendar.calendar_year": 1999},
        [(None, None)],
    ),
    "a filter on one fact leaves the others whole": (
        ["compute_cost", "billed_cost"],
        [],
        {"usage.item_kind": "Cube"},
        [(6.0, 124.0)],
    ),
    "a filter on the bill changes the rate": (
        ["compute_cost", "sum_cu"],
        [],
        {"billing.meter_sub_category": ["Compute"]},
        [(14.0, 15 * 3600.0)],
    ),
    "a measure repeats across a field that does not reach it": (
        ["compute_cost", "billed_cost", "number_of_vcores"],
        ["usage.item_kind", "calendar.calendar_month"],
        {"capacities.region_name": "North Vale"},
        [("Script", 1, 3.0, 20.0, 1), ("Cube", 1, 6.0, 20.0, 1)],
    ),
    "a period without rows": (
        ["billed_cost"],
        ["meters.meter_key"],
        {"calendar.calendar_date": Period.month_of(date(2025, 2, 1))},
        [],
    ),
}


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("measures", "by", "filters", "expected"), CASES.values(), ids=CASES
)
def test_evaluates_measures_in_filter_context(model, measures, by, filters, expected):
    assert_same_rows(
        collect_sorted_rows(evaluate(model, measures, by, filters)), expected
    )


def test_null_calendar_filter_selects_rows_outside_calendar(spark, tmp_path):
    times = ["2024-12-31", "2025-01-10", "2025-02-10", None]
    model = open_model(
        spark,
        b.write_landing_tables(
            tmp_path, usage_records=[b.usage(time) for time in times]
        ),
    )
    month = "calendar.calendar_month"
    result = evaluate(model, ["sum_duration"], [month], {month: [2, None]})
    assert collect_sorted_rows(result) == [(2, 60.0), (None, 120.0)]


def test_calendar_filter_is_pushed_down_to_cost_lines_scan(as_if_large, awkward):
    filters = {"calendar.calendar_month": [2, 3]}
    plan = get_physical_plan(
        evaluate(open_model(as_if_large, awkward), ["compute_cost"], filters=filters)
    )
    assert (
        "GreaterThanOrEqual(usage_date,20250201), LessThanOrEqual(usage_date,20250331)"
        in plan
    )


def test_ambiguous_columns_are_prefixed_with_table_name(model):
    by = ["usage.capacity_id", "capacities.capacity_id"]
    result = evaluate(model, {"seconds": Total("usage", "sum_duration")}, by)
    assert result.columns == ["usage_capacity_id", "capacities_capacity_id", "seconds"]
    assert collect_sorted_rows(result) == [
        ("C1", "C1", 120.0),
        ("C1", None, 60.0),
        ("C2", "C2", 60.0),
    ]


@pytest.mark.parametrize(
    ("measures", "by", "complaint"),
    [
        (["profit"], [], "no measure"),
        (["sum_cu"], ["items.name"], "no table"),
        (["sum_cu"], ["capacities.colour"], "no field"),
        (["billed_cost"], ["usage.item_kind"], "no chosen measure"),
    ],
)
def test_invalid_arguments_raise_descriptive_errors(model, measures, by, complaint):
    with pytest.raises(ValueError, match=complaint):
        evaluate(model, measures, by)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("report", "measures", "by", "filters"),
    [
        (
            costs.cost_filtered,
            ["compute_cost", "storage_cost"],
            ["capacities.capacity_name", "meters.meter_key"],
            {
                "capacities.region_name": "North Vale",
                "calendar.calendar_date": costs.FILTERED_PERIOD,
                "workspaces.provision_state": "Active",
            },
        ),
        (
            bill.billed_cost_filtered,
            ["billed_cost", "billed_quantity"],
            ["capacities.capacity_name", "meters.meter_key", "calendar.month_start"],
            {
                "mapping.operation_key": bill.FILTERED_OPERATIONS,
                "workspaces.provision_state": "Dormant",
            },
        ),
    ],
)
def test_filtered_measures_match_predefined_reports(
    spark, awkward, report, measures, by, filters
):
    pivot = evaluate(open_model(spark, awkward), measures, by, filters)
    assert_same_rows(
        collect_sorted_rows(pivot.fillna(0.0)),
        collect_sorted_rows(report(spark, awkward).fillna(0.0)),
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("report", "measure"),
    [
        (costs.item_cost_with_unknown, "compute_cost_with_unknown"),
        (costs.storage_cost_with_unknown, "storage_cost_with_unknown"),
    ],
)
def test_measures_with_unknown_match_predefined_reports(
    spark, awkward, report, measure
):
    by = ["calendar.calendar_date", "capacities.capacity_name", "meters.meter_key"]
    pivot = evaluate(open_model(spark, awkward), [measure], by)
    expected = report(spark, awkward).groupBy(*pivot.columns[:3]).sum("cost")
    assert_same_rows(collect_sorted_rows(pivot), collect_sorted_rows(expected))
