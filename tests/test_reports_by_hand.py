"""Reports checked against values computed by hand, independently of the reference SQL."""

from datetime import date

import pytest

from meterbook.jobs.costs import statement_adjustments
from meterbook.plans.catalog import REPORTS
from tests import builders as b
from tests.comparing import assert_same_rows, collect_sorted_rows

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
TENTH = date(2025, 1, 10)
HOUR = 3600.0
UNIT_DAY = 86_400.0


def make_april_usage(*daily_units: int, **overrides) -> list[dict]:
    """Build one usage record per day from April 10, each using the given number of unit-days."""
    days = enumerate(daily_units, 10)
    return [
        b.usage(f"2025-04-{day}", sum_cu=n * UNIT_DAY, **overrides) for day, n in days
    ]


CASES = {
    "one spike in ten days is not worth a size, one in two is": (
        REPORTS["capacity_size_advice"],
        {
            "capacities": [b.capacity(), b.capacity("C2", "beta")],
            "usage_records": make_april_usage(*[1] * 9, 1000)
            + make_april_usage(1, 70, capacity_id="C2"),
        },
        [("C1", 2, 1.0, 2, "keep"), ("C2", 2, 70.0, 128, "grow")],
    ),
    "a single price has no premium": (
        REPORTS["greatest_rate_premium"],
        {
            "usage_records": [b.usage(sum_cu=1e6 * HOUR)],
            "cost_lines": [b.line(pre_tax_cost=0.12344, usage_quantity=1.0)],
        },
        [("alpha", JANUARY, "batchunits", 123_400.0, 123_400.0, 0.0)],
    ),
    "two prices have one": (
        REPORTS["greatest_rate_premium"],
        {
            "usage_records": [b.usage()],
            "cost_lines": [
                b.line(),
                b.line(meter_sub_category="Burst", pre_tax_cost=12.0),
            ],
        },
        [("alpha", JANUARY, "batchunits", 3.0, 2.5, 0.5)],
    ),
    "a month that was empty at closing is adjusted": (
        statement_adjustments,
        {
            "usage_records": [b.usage("2025-03-10")],
            "cost_lines": [b.line(20250310, "2025-04-05")],
        },
        [("W1", MARCH, 0.0, 2.0, 2.0)],
    ),
    "what a reversal leaves of a bill still gives a rate": (
        REPORTS["rate_by_grain"],
        {
            "cost_lines": [
                b.line(pre_tax_cost=2 * n, usage_quantity=n) for n in (1e6, -1e6, 1e-6)
            ]
        },
        [(TENTH, "alpha", "batchunits", 2.0, 2.0)],
    ),
    "no activity is an overall row of zeros": (
        REPORTS["approx_active_items"],
        {"usage_records": [b.usage(sum_cu=0.0)]},
        [(None, None, 0, 0)],
    ),
    "idle time is shared by direct cost, and an unused bill stays whole": (
        REPORTS["full_bill_allocation"],
        {
            "workspaces": [b.workspace(), b.workspace("W2"), b.workspace("W3")],
            "usage_records": [
                b.usage(workspace_id=name, sum_cu=hours * HOUR)
                for name, hours in {"W1": 1, "W2": 3, "W3": -1}.items()
            ],
            "cost_lines": [
                b.line(),
                b.line(meter="Idle", pre_tax_cost=92.0),
                b.line(20250210),
            ],
        },
        [
            ("alpha", JANUARY, "W1", 2.0, 25.0),
            ("alpha", JANUARY, "W2", 6.0, 75.0),
            ("alpha", FEBRUARY, None, 0.0, 8.0),
        ],
    ),
    "each meter recovers its own share": (
        REPORTS["bill_reconciliation"],
        {
            "usage_records": [b.usage()],
            "cost_lines": [
                b.line(),
                b.line(meter="Idle"),
                b.line(meter=None, pre_tax_cost=None),
            ],
        },
        [
            ("alpha", JANUARY, "batchunits", 8.0, 2.0, 0.25),
            ("alpha", JANUARY, "idle", 8.0, 0.0, 0.0),
            ("alpha", JANUARY, None, 0.0, 0.0, None),
        ],
    ),
    "an override changes a price or gives one": (
        REPORTS["override_cost_impact"],
        {
            "meter_overrides": [
                b.make_meter_mapping("script run", "Dear"),
                b.make_meter_mapping("New", "Dear"),
            ],
            "usage_records": [
                b.usage(),
                b.usage(operation_name="New", sum_cu=2 * HOUR),
            ],
            "cost_lines": [b.line(), b.line(meter="Dear", pre_tax_cost=20.0)],
        },
        [
            ("scriptrun", JANUARY, "dear", "batchunits", 5.0, 2.0),
            ("new", JANUARY, "dear", None, 10.0, 0.0),
        ],
    ),
    "moved and unlisted workspaces pay where they were": (
        REPORTS["moved_workspace_cost"],
        {
            "workspaces": [b.workspace(), b.workspace("W2", "C2")],
            "usage_records": [
                b.usage(),
                b.usage(workspace_id="W2"),
                b.usage(workspace_id="W2"),
            ],
            "storage_records": [b.storage(workspace_id="w1")],
            "cost_lines": [b.line(), b.line(meter="Bytes Held", pre_tax_cost=1.0)],
        },
        [
            ("W2", "C1", "moved", TENTH, TENTH, 4.0, 0.0),
            ("w1", "C1", "unlisted", TENTH, TENTH, 0.0, 0.25),
        ],
    ),
    "the newest tag counts, and untagged workspaces pool": (
        REPORTS["cost_by_cost_center"],
        {
            "workspaces": [b.workspace(name) for name in ("W1", "W2", "W3")],
            "usage_records": [
                b.usage(workspace_id=name) for name in ("W1", "W2", "W3")
            ],
            "cost_lines": [b.line()],
            "snapshot_rows": [
                *b.export(
                    "Workspaces",
                    "2025-01-01",
                    {"WorkspaceId": "W2", "CostCenter": "old"},
                ),
                *b.export(
                    "Workspaces", "2025-02-01", {"WorkspaceId": "W1", "CostCenter": "7"}
                ),
            ],
        },
        [("7", JANUARY, 1, 2.0, 0.0, 2.0), (None, JANUARY, 2, 4.0, 0.0, 4.0)],
    ),
    "a spike needs fourteen earlier days and over three times their median": (
        REPORTS["cost_spikes"],
        {
            "usage_records": make_april_usage(*[1] * 13, 9, 3, 4),
            "cost_lines": [b.line(20250400 + day) for day in range(10, 26)],
        },
        [("alpha", date(2025, 4, 25), 192.0, 48.0, 4.0, "scriptrun")],
    ),
    "three times the hours at half the price": (
        REPORTS["price_volume_variance"],
        {
            "usage_records": [
                b.usage(),
                b.usage("2025-02-10", sum_cu=3 * HOUR),
                *make_april_usage(1),
            ],
            "cost_lines": [
                b.line(),
                b.line(20250210, pre_tax_cost=4.0),
                b.line(20250410),
            ],
        },
        [("alpha", "batchunits", FEBRUARY, 3.0, 2.0, 3.0, 0.5, 6.0)],
    ),
    "spellings share one name, and an overridden row supplies none": (
        REPORTS["cost_by_meter_name"],
        {
            "meter_list": [
                b.make_meter_mapping("script run", "batch units"),
                b.make_meter_mapping("Script-Run", "Batch Units"),
                b.make_meter_mapping("Other", "BATCH UNITS"),
            ],
            "meter_overrides": [b.make_meter_mapping("other", "Else")],
            "usage_records": [b.usage(), b.usage(operation_name="SCRIPT RUN")],
            "cost_lines": [b.line()],
        },
        [("Batch Units", "Script-Run", JANUARY, 4.0, 0.0, 4.0)],
    ),
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("case", CASES)
def test_report_matches_expected_rows(spark, tmp_path, case):
    report, tables, expected = CASES[case]
    folder = b.write_landing_tables(tmp_path / str(list(CASES).index(case)), **tables)
    assert_same_rows(collect_sorted_rows(report(spark, folder)), expected)
