"""Tests for batch jobs: loaded data, failure recovery and idempotency."""

from datetime import date
from itertools import islice, product
from string import ascii_lowercase

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.jobs import facts
from meterbook.jobs.costs import (
    issue_statements,
    item_cost_table,
    statement_table,
    update_item_cost,
)
from meterbook.jobs.dimensions import (
    build_calendar,
    replace_capacities,
    replace_workspaces,
)
from meterbook.jobs.facts import BILLING_LOAD, USAGE_LOAD, LoadOutcome
from meterbook.jobs.history import history_table, merge_exports, workspace_history
from meterbook.jobs.mapping import build_mapping_and_meters, mapping_build
from meterbook.jobs.refresh import (
    chargeback_refresh,
    refresh_metrics,
    refresh_warehouse,
    report_duplicate_keys,
)
from meterbook.jobs.responses import (
    ResponseTables,
    archive_responses,
    billing_response_ingest,
    billing_restatement_merge,
    ingest_responses,
    upsert_cost_records,
    stage_monthly_batches,
)
from meterbook.jobs.upkeep import summarize_warehouse
from meterbook.model.star import WarehouseModel, open_landed
from meterbook.periods import Period
from meterbook.plain_sql import LIBRARY_FOLDER, load_statements
from meterbook.sources.exports import WORKSPACES, filter_exports
from meterbook.sources.landing import Landing
from meterbook.sources.responses import parse_responses
from meterbook.sources.tables import SchemaMode, SchemaMismatchError
from meterbook.sources.warehouse import Warehouse, generate_trial_schema_name
from tests import builders as b
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_max_broadcast_rows,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tests.stopping import Stopped


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def landed(spark, tmp_path):
    return lambda **tables: Landing(
        spark, b.write_landing_tables(tmp_path / "landing", **tables)
    )


@pytest.fixture
def many_operations(landed) -> Landing:
    """Land 5,000 mapped operations, with one used in enough workspaces to make usage the larger table."""
    names = map("".join, islice(product(ascii_lowercase, repeat=3), 4999))
    page = b.make_mapping_page(
        1, *([name, "Batch Units"] for name in ["Script Run", *names])
    )
    unmatched_usage = [b.usage(workspace_id=f"{n * 7919**9:x}") for n in range(30_000)]
    return landed(
        doc_pages=[page],
        usage_records=[b.usage(), *unmatched_usage],
        cost_lines=[b.line()],
    )


def january(day: int) -> date:
    return date(2025, 1, day)


def get_missing_amounts_by_day(raw, billing_table) -> dict[date, float]:
    return dict(
        BILLING_LOAD.audit(raw, billing_table)
        .select("usage_date", "missing_amount")
        .collect()
    )


def test_usage_loads_through_yesterday_and_never_rereads_a_day(landed, warehouse):
    raw = landed(
        usage_records=[
            b.usage("2024-12-21 23:00"),
            b.usage("2024-12-22 00:00"),
            b.usage("2025-01-19 23:00", landed="2025-01-20 23:59"),
            b.usage("2025-01-19 22:00", landed="2025-01-21"),
            b.usage("2025-01-20 00:00"),
            b.usage("2025-01-20 00:00"),
            b.usage("2025-01-21 00:00", sum_cu=None, sum_duration=None),
            b.usage(None),
        ]
    )
    table = warehouse.facts["usage"]
    outcomes = [USAGE_LOAD.run(raw, table, january(day)) for day in (20, 20, 22, 23)]
    assert outcomes == [
        LoadOutcome.LOADED,
        LoadOutcome.NOTHING_TO_PULL,
        LoadOutcome.LOADED,
        LoadOutcome.NO_ROWS,
    ]
    expected = [
        (date(2024, 12, 22), 3600.0),
        (january(19), 3600.0),
        (january(20), 7200.0),
    ]
    assert collect_sorted_rows(table.read().select("usage_date", "sum_cu")) == expected


def test_billing_loads_through_today_for_subscriptions_in_scope(landed, warehouse):
    lines = [b.line(20241231), b.line(20250101), b.line(20250120), b.line(20250121)]
    lines += [
        b.line(subscription_id="other"),
        b.line(resource_type="p.other"),
        b.line(20250100),
    ]
    raw = landed(cost_lines=lines, billing_scopes=[{"subscription_id": "S1"}] * 2)
    BILLING_LOAD.run(raw, warehouse.facts["billing"], january(20))
    loaded_df = warehouse.read("billing").select(
        "usage_date", "pre_tax_cost", "resource_name", "rate"
    )
    assert collect_sorted_rows(loaded_df) == [
        (january(1), 8.0, "alpha", 2.0),
        (january(20), 8.0, "alpha", 2.0),
    ]


def test_empty_load_writes_no_files(landed, warehouse, tmp_path):
    assert (
        USAGE_LOAD.run(landed(), warehouse.facts["usage"], january(20))
        is LoadOutcome.NO_ROWS
    )
    assert not [path for path in (tmp_path / "warehouse").rglob("*") if path.is_file()]


def test_load_evaluates_source_once(spark, landed, warehouse):
    raw = landed(cost_lines=[b.line()])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines_df = raw["cost_lines"].mapInArrow(count_rows, raw["cost_lines"].schema)
    BILLING_LOAD.run(
        {**raw, "cost_lines": lines_df}, warehouse.facts["billing"], january(20)
    )
    assert rows_read.value == warehouse.read("billing").count() == 1


@pytest.mark.parametrize("fact", facts.FACT_LOADS)
def test_load_shuffles_records_once_and_audit_shuffles_only_daily_totals(
    spark, landed, warehouse, fact
):
    keys = [(day, str(number)) for day in range(1, 11) for number in range(100)]
    raw = landed(
        cost_lines=[b.line(20250100 + day, meter=name) for day, name in keys],
        usage_records=[
            b.usage(f"2025-01-{day:02}", item_name=name) for day, name in keys
        ],
        storage_records=[
            b.storage(f"2025-01-{day:02}", workspace_id=name) for day, name in keys
        ],
    )
    load = facts.FACT_LOADS[fact]
    table = warehouse.facts[fact]
    assert count_shuffled_rows(spark, lambda: load.run(raw, table, january(20))) == 1000
    assert (table.read().count(), len(table.read().inputFiles())) == (1000, 10)
    assert count_shuffled_rows(spark, lambda: load.audit(raw, table).collect()) == 20


def test_scopes_above_broadcast_threshold_select_same_lines(
    landed, warehouse, monkeypatch
):
    monkeypatch.setattr(facts, "BROADCAST_SCOPES", 2)
    lines = [b.line(subscription_id=name) for name in ("S1", "S1", "S2", "other")]
    scopes = [{"subscription_id": name} for name in ("S1", "S2", "S2")]
    raw = landed(cost_lines=lines, billing_scopes=scopes)
    BILLING_LOAD.run(raw, warehouse.facts["billing"], january(20))
    assert collect_sorted_rows(
        warehouse.read("billing").select("pre_tax_cost", "rate")
    ) == [(24.0, 2.0)]
    assert get_missing_amounts_by_day(raw, warehouse.facts["billing"]) == {
        january(10): 0.0
    }


def test_metrics_refresh_recovers_from_failure_between_fact_loads(
    landed, warehouse, stop
):
    days = ["2025-01-10", "2025-01-11", "2025-01-12"]
    raw = landed(
        usage_records=[*map(b.usage, days)], storage_records=[*map(b.storage, days)]
    )
    refresh_metrics(raw, warehouse, january(11))
    stop.at("storage")
    with pytest.raises(Stopped):
        refresh_metrics(raw, warehouse, january(12))
    assert [warehouse.facts[name].last_day().day for name in ("usage", "storage")] == [
        11,
        10,
    ]
    refresh_metrics(raw, warehouse, january(13))
    for name in ("usage", "storage"):
        assert collect_sorted_rows(
            warehouse.read(name).selectExpr("day(usage_date)")
        ) == [(10,), (11,), (12,)]


def test_preview_is_limited_to_1000_rows(warehouse):
    build_calendar(warehouse, Period(date(2025, 1, 1), date(2027, 12, 31)))
    assert (
        warehouse.read("calendar").count()
        > warehouse.preview("calendar").count()
        == 1000
    )


def test_failed_backfill_can_be_rerun_and_replaces_only_requested_days(
    landed, warehouse, stop
):
    days = ["2025-01-10", "2025-01-11"]
    records = [
        b.usage(day, landed_at) for day in days for landed_at in (None, "2025-06-01")
    ]
    raw = landed(usage_records=records)
    table = warehouse.facts["usage"]
    backfill_period = Period(january(10), january(10))
    USAGE_LOAD.run(raw, table, january(20))
    stop.at("usage")
    with pytest.raises(Stopped):
        USAGE_LOAD.backfill(raw, table, backfill_period)
    assert collect_sorted_rows(table.read().select("sum_cu")) == [(3600.0,), (3600.0,)]
    USAGE_LOAD.backfill(raw, table, backfill_period)
    USAGE_LOAD.backfill(raw, table, backfill_period)
    expected = [(january(10), 7200.0), (january(11), 3600.0)]
    assert collect_sorted_rows(table.read().select("usage_date", "sum_cu")) == expected


def test_nightly_runs_add_one_day_each(landed, warehouse):
    raw = landed(usage_records=[b.usage(f"2025-01-{day}") for day in (10, 11, 11, 12)])
    table = warehouse.facts["usage"]
    USAGE_LOAD.catch_up(raw, table, [january(11), january(12), january(13)])
    expected = [(january(10), 3600.0), (january(11), 7200.0), (january(12), 3600.0)]
    assert collect_sorted_rows(table.read().select("usage_date", "sum_cu")) == expected


def test_late_lines_reload_affected_days_without_advancing_watermark(landed, warehouse):
    late_date = "2025-03-01"
    raw = landed(
        cost_lines=[
            *[b.line(day) for day in (20250110, 20250111, 20250113)],
            b.line(20250111, "2025-02-01"),
            b.line(20250110, late_date, pre_tax_cost=-8.0, usage_quantity=-4.0),
            b.line(20250112, late_date),
            b.line(20250114, late_date),
        ]
    )
    table = warehouse.facts["billing"]
    assert BILLING_LOAD.reload_late(raw, table, since=None) == []
    BILLING_LOAD.run(raw, table, january(20))
    missing = {january(10): -8.0, january(11): 8.0, january(12): 8.0, january(13): 0.0}
    assert get_missing_amounts_by_day(raw, table) == missing
    for _ in range(2):
        assert BILLING_LOAD.reload_late(raw, table, date(2025, 3, 1)) == [
            january(10),
            january(12),
        ]
    assert get_missing_amounts_by_day(raw, table) == missing | {
        january(10): 0.0,
        january(12): 0.0,
    }
    assert collect_sorted_rows(
        table.read().select("usage_date", "pre_tax_cost", "rate")
    ) == [
        (january(10), 0.0, None),
        (january(11), 8.0, 2.0),
        (january(12), 8.0, 2.0),
        (january(13), 8.0, 2.0),
    ]


def test_workspace_schema_evolves_with_export(landed, warehouse):
    raw = landed(
        snapshot_rows=[
            *b.export(
                "Workspaces", "2025-01-01", {"WorkspaceId": "old", "Legacy Tag": "x"}
            ),
            *b.export(
                "Workspaces", "2025-01-05", {"Cost Center": "7", "WorkspaceId": "new"}
            ),
        ]
    )
    table = warehouse.dimensions["workspaces"]
    replace_workspaces(raw, table, january(4))
    assert collect_sorted_rows(table.read().select("workspace_id", "legacy_tag")) == [
        ("old", "x")
    ]
    assert "cost_center" not in table.read().columns
    replace_workspaces(raw, table, january(5))
    assert collect_sorted_rows(
        table.read().select("capacity_workspace_key", "cost_center")
    ) == [("new", "7")]
    assert "legacy_tag" not in table.read().columns


def test_replace_capacities_rejects_schema_mismatch(spark, landed, warehouse):
    table = warehouse.dimensions["capacities"]
    table.overwrite(spark.range(1), SchemaMode.REPLACE)
    with pytest.raises(SchemaMismatchError):
        replace_capacities(landed(), table)


def test_missing_export_does_not_truncate_dimension(landed, warehouse):
    raw = landed()
    table = warehouse.dimensions["capacities"]
    replace_capacities(raw, table)
    replace_capacities(raw, table, as_of=date(2020, 1, 1))
    assert collect_sorted_rows(table.read().select("capacity_name")) == [("alpha",)]


def test_rerun_restores_overrides_after_failure_between_writes(landed, warehouse, stop):
    pairs = [["Run", "Old"], ["RUN!", "Older"], ["Read", "Operations via API"]]
    raw = landed(
        doc_pages=[
            b.make_mapping_page(3, ["Retired", "Old"], fetched="2025-01-01"),
            b.make_mapping_page(2, *pairs, fetched="2025-01-02"),
            b.make_mapping_page(1, html=None, fetched="2025-01-03"),
        ],
        meter_overrides=[
            b.make_meter_mapping("run", "New"),
            b.make_meter_mapping("Extra", "Operations via API"),
        ],
    )
    stop.at("mapping", writes_allowed=1)
    with pytest.raises(Stopped):
        build_mapping_and_meters(raw, warehouse)
    assert warehouse.read("mapping").count() == 3
    build_mapping_and_meters(raw, warehouse)
    assert collect_sorted_rows(
        warehouse.read("mapping").select("operation_name", "meter_key")
    ) == [
        ("Extra", "operationsviaapi"),
        ("Read", "operationsviaproxy"),
        ("run", "new"),
        ("run", "new"),
    ]
    assert warehouse.preview("meters").count() == 3


def test_conflicting_overrides_are_rejected_before_any_write(landed, warehouse):
    raw = landed(
        meter_overrides=[
            b.make_meter_mapping("Run", "One"),
            b.make_meter_mapping("run 2", "One"),
        ]
    )
    with pytest.raises(ValueError, match="same operation_key"):
        build_mapping_and_meters(raw, warehouse)
    assert not warehouse.dimensions["mapping"].exists()


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_mapping_and_response_rows_match_reference_sql(request, spark, tables):
    folder = request.getfixturevalue(tables)
    statements = load_statements(LIBRARY_FOLDER)
    assert_matches_sql(
        mapping_build(spark, folder), statements["merged_mapping"], folder
    )
    typed_rows_sql = (
        f"SELECT * EXCLUDE (fetched_at) FROM ({statements['typed_response_rows']})"
    )
    assert_matches_sql(billing_response_ingest(spark, folder), typed_rows_sql, folder)


def test_responses_load_exactly_once_across_failures_reruns_and_schema_changes(
    spark, tmp_path, stop
):
    # The truncated response body is synthetic test data.
    initial_responses = [
        b.make_response(1, b.make_response_body([b.make_response_row(), [1]])),
        b.make_response(2, '{"properties": {'),
    ]
    extra_column_body = b.make_response_body(
        [[*b.make_response_row(), "Usage"]], [*b.RESPONSE_COLUMNS, "ChargeKind"]
    )
    folder = b.write_landing_tables(
        tmp_path / "landing", billing_responses=initial_responses
    )
    tables = ResponseTables(spark, f"{tmp_path}/tables")

    def run_ingest() -> None:
        ingest_responses(Landing(spark, folder)["billing_responses"], tables)

    stop.at("response_rows")
    with pytest.raises(Stopped):
        run_ingest()
    run_ingest()
    b.append_landing_file(
        folder, "billing_responses", [b.make_response(3, extra_column_body)]
    )
    run_ingest()
    run_ingest()
    loaded_df = tables.typed.read().select("response_id", "charge_kind")
    assert collect_sorted_rows(loaded_df) == [(1, None), (3, "Usage")]
    rejected_df = tables.set_aside.read().select("response_id", "row_index", "reason")
    assert collect_sorted_rows(rejected_df) == [
        (1, 1, "wrong_length"),
        (2, None, "malformed"),
    ]


def test_incremental_ingest_does_not_read_earlier_partitions(spark, tmp_path):
    tables = ResponseTables(spark, f"{tmp_path}/tables")
    body = b.make_response_body([b.make_response_row()])
    for day in (11, 12):
        # Deliberately corrupt the existing partitions so that any attempt to read them fails.
        for file in tmp_path.glob("tables/response_rows/fetched_date=*/part-*"):
            file.write_text("no longer Parquet")
        response = b.make_response(day, body, fetched=f"2025-01-{day}")
        folder = b.write_landing_tables(
            tmp_path / f"landing-{day}", billing_responses=[response]
        )
        ingest_responses(Landing(spark, folder)["billing_responses"], tables)
    assert collect_sorted_rows(
        tables.typed.read_days([january(12)]).select("response_id")
    ) == [(12,)]


def test_archiving_is_idempotent(spark, landed, tmp_path):
    raw = landed(
        billing_responses=[
            b.make_response(1, b.make_response_body([["a", 1]], ["Meter", "meter"]))
        ]
    )
    archive = ResponseTables(spark, f"{tmp_path}/tables").archive
    for _ in range(2):
        archive_responses(raw["billing_responses"], archive)
    assert collect_sorted_rows(archive.read().select("meter", "meter_2")) == [
        ("a", "1")
    ]


def test_restatement_upsert_gives_same_result_in_reverse_batch_order(
    spark, awkward, tmp_path
):
    cost_table = ResponseTables(spark, str(tmp_path)).figures
    for batch in reversed(
        stage_monthly_batches(Landing(spark, awkward)["billing_responses"]).values()
    ):
        upsert_cost_records(parse_responses(batch), cost_table)
    expected_df = billing_restatement_merge(spark, awkward)
    assert_same_rows(
        collect_sorted_rows(cost_table.read().drop("row_index")),
        collect_sorted_rows(expected_df),
    )


def test_history_merge_is_idempotent_and_independent_of_batching(
    spark, awkward, tmp_path
):
    history = history_table(spark, str(tmp_path))
    exports_df = Landing(spark, awkward)["snapshot_rows"]
    for as_of in (january(1), january(20), january(20), january(1), None, None):
        merge_exports(filter_exports(exports_df, WORKSPACES, as_of), history)
    assert collect_sorted_rows(history.read()) == collect_sorted_rows(
        workspace_history(spark, awkward)
    )


def test_late_arriving_export_is_merged_into_history_chronologically(
    spark, landed, tmp_path
):
    names = {"2025-01-01": "Old", "2025-01-02": "Interim", "2025-01-03": "Old"}
    records = {
        day: {"WorkspaceId": "W1", "WorkspaceName": name} for day, name in names.items()
    }
    rows = [
        row
        for day, record in records.items()
        for row in b.export("Workspaces", day, record)
    ]
    exports_df = landed(snapshot_rows=rows)["snapshot_rows"]
    history = history_table(spark, tmp_path)
    merge_exports(exports_df.filter("day(taken_at) <> 2"), history)
    with pytest.raises(ValueError, match="without that of 2025-01-03"):
        merge_exports(exports_df.filter("day(taken_at) = 2"), history)
    merge_exports(exports_df, history)
    versions_df = history.read().selectExpr(
        "day(valid_from)", "day(valid_to)", "workspace_name"
    )
    assert collect_sorted_rows(versions_df) == [
        (1, 2, "Old"),
        (2, 3, "Interim"),
        (3, None, "Old"),
    ]


def test_item_cost_inserts_updates_and_deletes_only_on_affected_days(
    spark, landed, tmp_path
):
    late_date = "2025-02-01"
    raw = landed(
        usage_records=[
            *[b.usage(f"2025-01-0{day}") for day in (1, 2, 3, 4)],
            b.usage("2025-01-02", late_date),
        ],
        cost_lines=[
            *[b.line(20250100 + day) for day in (1, 2, 3)],
            b.line(20250103, late_date, pre_tax_cost=-8.0, usage_quantity=-4.0),
            b.line(20250104, late_date),
        ],
    )
    model = open_landed(spark, raw)
    table = item_cost_table(spark, str(tmp_path))
    update_item_cost(model, table, landed_through=january(31))
    unaffected_files = table.read_days([january(1)]).inputFiles()
    for _ in range(2):
        days = update_item_cost(model, table, landed_from=date(2025, 2, 1))
        assert days == [january(2), january(3), january(4)]
        costs = collect_sorted_rows(table.read().select("usage_date", "cost"))
        assert costs == [(january(1), 2.0), (january(2), 4.0), (january(4), 2.0)]
    assert table.read_days([january(1)]).inputFiles() == unaffected_files


def test_reissuing_statements_overwrites_only_requested_month(spark, tmp_path):
    records = [b.usage("2025-01-10"), b.usage("2025-02-10")]
    lines = [b.line(), b.line(20250210)]
    folder = b.write_landing_tables(
        tmp_path / "landing", usage_records=records, cost_lines=lines
    )
    table = statement_table(spark, str(tmp_path))
    issue_statements(open_landed(spark, folder), table)
    b.append_landing_file(folder, "usage_records", records)
    issue_statements(open_landed(spark, folder), table, month=date(2025, 2, 1))
    issued_df = table.read().select("month_start", "total_cost", "previous_total")
    assert collect_sorted_rows(issued_df) == [
        (january(1), 2.0, None),
        (date(2025, 2, 1), 4.0, 4.0),
    ]


@pytest.mark.parametrize("table", ["storage", "meters", "duplicate_keys"])
def test_chargeback_refresh_recovers_from_write_failure(
    spark, landed, warehouse, stop, table
):
    raw = landed(
        usage_records=[b.usage()],
        storage_records=[b.storage()],
        cost_lines=[b.line(), b.line(meter="Bytes Held", pre_tax_cost=1.0)],
    )
    options = {
        "run_days": [january(20)],
        "schema": "recovered",
        "target": warehouse.folder,
    }
    stop.at(table)
    with pytest.raises(Stopped):
        chargeback_refresh(spark, raw, **options)
    charges_df = chargeback_refresh(spark, raw, **options)
    assert collect_sorted_rows(charges_df) == [("alpha", january(1), 2.0, 0.25, 2.25)]
    counts = [spark.table(f"recovered.{name}").count() for name in warehouse.tables]
    assert counts == [2, 1, 1, 1, 1, 365, 2, 2]


def test_refresh_avoids_broadcast_fan_out_of_large_mapping(spark, many_operations):
    charges_df = chargeback_refresh(spark, many_operations, run_days=[january(20)])
    assert collect_sorted_rows(charges_df) == [("alpha", january(1), 2.0, 0.0, 2.0)]
    assert get_max_broadcast_rows(charges_df) < 50_000


def test_warehouse_summary_avoids_broadcast_fan_out_of_large_mapping(
    many_operations, warehouse
):
    refresh_warehouse(
        many_operations, warehouse, [january(20)], generate_trial_schema_name()
    )
    summary_df = summarize_warehouse(warehouse).select(
        "table_name", "row_count", "allocated_cost"
    )
    assert {("mapping", 5000, None), ("usage", 30_001, 2.0)} < set(
        collect_sorted_rows(summary_df)
    )
    assert get_max_broadcast_rows(summary_df) < 50_000


@pytest.mark.parametrize("in_use", [10, 60_000])
def test_warehouse_summary_does_not_broadcast_large_dimensions(
    spark, landed, warehouse, in_use
):
    page = b.make_mapping_page(1, ["Script Run", "Batch Units"])
    raw = landed(doc_pages=[page], usage_records=[b.usage()], cost_lines=[b.line()])
    refresh_warehouse(raw, warehouse, [january(20)], generate_trial_schema_name())

    def generate_rows(table: str, count: int, *columns: str) -> DataFrame:
        key_col = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
        replicated_df = spark.range(count).crossJoin(warehouse.read(table))
        return replicated_df.withColumns(dict.fromkeys(columns, key_col)).drop("id")

    operation_columns = ["operation_name", "operation_key"]
    for table, columns in {
        "mapping": operation_columns,
        "workspaces": ["workspace_id"],
    }.items():
        expanded_df = warehouse.read(table).union(
            generate_rows(table, 60_000, *columns)
        )
        warehouse.dimensions[table].overwrite(expanded_df)
    warehouse.facts["usage"].append(
        generate_rows("usage", in_use, "workspace_id", *operation_columns)
    )

    summary_df = summarize_warehouse(warehouse).select(
        "table_name", "row_count", "allocated_cost"
    )
    assert ("usage", in_use + 1, 2.0 * (in_use + 1)) in collect_sorted_rows(summary_df)
    assert get_max_broadcast_rows(summary_df) < 1000


def test_refresh_reports_duplicate_keys(spark, landed, warehouse):
    page = b.make_mapping_page(1, ["Run", "One"], ["run", "ONE"])
    chargeback_refresh(
        spark, landed(doc_pages=[page]), run_days=[], target=warehouse.folder
    )
    expected = [("meter_key", "one", 2, 2), ("operation_key", "run", 2, 2)]
    assert collect_sorted_rows(report_duplicate_keys(warehouse)) == expected


def test_warehouse_model_rejects_folder_with_missing_tables(warehouse):
    with pytest.raises(SchemaMismatchError, match="lacks the tables"):
        WarehouseModel(warehouse)
