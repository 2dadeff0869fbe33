"""A report gives the same from a warehouse as from the delivered tables that it was filled from."""

import inspect

import pytest

from meterbook.jobs.dimensions import build_calendar
from meterbook.model.facts import CONSUMPTION_KINDS, aggregate_daily_consumption
from meterbook.model.star import LandedModel, Source, WarehouseModel, open_landed
from meterbook.plans.catalog import REPORTS
from meterbook.sources.tables import SchemaMode
from meterbook.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_sorted_rows

# These reports depend on individual records, which the warehouse aggregates by day.
RECORD_LEVEL_REPORTS = {
    "approx_active_items",
    "billing_gaps",
    "capacity_move_groups",
    "idle_storage_workspaces",
    "meter_suggestions",
    "unpriced_usage",
    "workspace_usage_segments",
}
ANY_SOURCE_REPORTS = [
    name
    for name, report in REPORTS.items()
    if inspect.signature(report).parameters["source"].annotation == Source
]


@pytest.fixture(scope="module")
def landed(spark, awkward) -> LandedModel:
    """The delivered tables, less the one meter that a stored mapping ignores: it has no letters."""
    raw_tables = open_landed(spark, awkward).raw
    valid_meters_df = raw_tables["meter_list"].filter(
        "billing_meter IS DISTINCT FROM '42'"
    )
    return LandedModel(spark, {**raw_tables, "meter_list": valid_meters_df})


@pytest.fixture(scope="module")
def stored(spark, awkward, tmp_path_factory) -> WarehouseModel:
    landed = open_landed(spark, awkward)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    warehouse.facts["billing"].append(landed.billing())
    for kind in CONSUMPTION_KINDS:
        warehouse.facts[kind.fact].append(
            aggregate_daily_consumption(landed.consumption(kind), kind)
        )
    dimensions = {
        "capacities": landed.raw["capacities"],
        "workspaces": landed.raw["workspaces"],
        "mapping": landed.named_mapping,
        "meters": landed.meter_names,
    }
    for name, df in dimensions.items():
        warehouse.dimensions[name].overwrite(df, SchemaMode.ADD)
    build_calendar(warehouse, landed.calendar)
    return WarehouseModel(warehouse)


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", ANY_SOURCE_REPORTS)
def test_warehouse_report_matches_landed_report(spark, landed, stored, name):
    actual_df = REPORTS[name](spark, stored)
    expected_df = REPORTS[name](spark, landed)
    assert actual_df.dtypes == expected_df.dtypes
    if name not in RECORD_LEVEL_REPORTS:
        assert_same_rows(
            collect_sorted_rows(actual_df), collect_sorted_rows(expected_df)
        )


def test_only_warehouse_model_mapping_excludes_empty_meter_key(spark, awkward, stored):
    empty_key_filter = "meter_key = ''"
    assert open_landed(spark, awkward).mapping.filter(empty_key_filter).count() == 1
    assert stored.warehouse.read("mapping").filter(empty_key_filter).count() == 1
    assert stored.mapping.filter(empty_key_filter).isEmpty()


def test_landed_only_report_rejects_warehouse_source(spark, stored):
    with pytest.raises(TypeError, match="delivered tables"):
        REPORTS["late_arrivals"](spark, stored)
