"""End-to-end tests for every CLI command."""

import pytest

from meterbook.cli.commands import Commands
from meterbook.cli.options import parse_options
from meterbook.sources.tables import StoredTable
from tests import builders as b
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return b.write_landing_tables(
        tmp_path_factory.mktemp("landing"),
        usage_records=[b.usage()],
        storage_records=[b.storage()],
        cost_lines=[b.line(), b.line(0)],
        billing_responses=[
            b.make_response(1, b.make_response_body([b.make_response_row()]))
        ],
    )


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str) -> str:
        options = parse_options(command_line.split())
        options.command(Commands(spark, options))
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("command", "table", "row_count"),
    [
        ("refresh-metrics --run-day 2025-01-20", "storage", 1),
        ("load billing --run-day 2025-01-20", "billing", 1),
        ("backfill usage --days 2025-01-01:2025-01-31", "usage", 1),
        ("build-mapping", "meters", 2),
        ("ingest-responses", "response_rows", 1),
        ("archive-responses", "archive", 1),
        ("merge-responses", "newest_figures", 1),
        ("update-history", "workspace_history", 1),
        ("update-cost --landed-from 2025-01-10", "item_cost", 1),
        ("find-faults", "faulty_lines", 1),
        ("issue-statements --month 2025-01", "statements", 1),
        ("stream meter-cost", "costs", 1),
    ],
)
def test_job_populates_target_table(
    spark, run, landing, tmp_path, command, table, row_count
):
    run(f"{command} --source {landing} --target {tmp_path}")
    assert StoredTable(spark, f"{tmp_path}/{table}").read().count() == row_count


def test_daily_warehouse_workflow(spark, run, landing, tmp_path):
    job_args = f"--source {landing} --target {tmp_path}/tables --run-day 2025-01-11"
    stored_args = f"--source {tmp_path}/tables --stored"
    run(f"refresh {job_args} --schema daily")
    assert spark.table("daily.usage").count() == 1
    assert run(f"load usage {job_args}") == "nothing to pull\n"
    assert "Batch Units" in run(f"preview meters --target {tmp_path}/tables")
    assert "/mapping/" in run(f"list-unused --target {tmp_path}/tables")
    assert "alpha" in run(f"report cost_by_capacity {stored_args}")

    filters = "--where calendar.calendar_month 1 --where usage.item_kind Script"
    run(
        f"pivot compute_cost {stored_args} --by usage.item_name {filters} --output {tmp_path}/pivot"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/pivot")) == [
        ("nightly", 2.0)
    ]


def test_late_arriving_rows_adjust_only_issued_months(spark, run, tmp_path):
    folder = b.write_landing_tables(
        tmp_path / "landing",
        usage_records=[b.usage()],
        cost_lines=[b.line(), b.line(20250210)],
        workspaces=[b.workspace(), b.workspace("W2")],
    )
    job_args = f"--source {folder} --target {tmp_path}/tables"
    run(f"issue-statements {job_args} --month 2025-01")
    assert "W1" not in run(f"adjust-statements {job_args}")

    b.append_landing_file(
        folder, "usage_records", [b.usage(workspace_id="W2"), b.usage("2025-02-10")]
    )
    b.append_landing_file(
        folder, "cost_lines", [b.line(pre_tax_cost=-2.0, usage_quantity=0.0)]
    )
    run(f"adjust-statements {job_args} --output {tmp_path}/adjustments")
    adjustments_df = spark.read.parquet(f"{tmp_path}/adjustments").drop("month_start")
    assert collect_sorted_rows(adjustments_df) == [
        ("W1", 2.0, 1.5, -0.5),
        ("W2", 0.0, 1.5, 1.5),
    ]


def test_calendar_option_controls_which_days_are_priced(run, landing):
    command = f"report item_cost --source {landing}"
    assert "scriptrun" in run(command)
    assert "scriptrun" not in run(f"{command} --calendar 2026-01-01:2026-12-31")


def test_printed_report_shows_untruncated_values_and_row_count(run, landing):
    assert b.make_resource_id("alpha") in run(
        f"report billing_daily --source {landing}"
    )
    full_output = run(f"report calendar_coverage --source {landing}")
    assert full_output.count("|2025-") == 365 and full_output.endswith("366 rows\n")
    limited_output = run(
        f"report calendar_coverage --source {landing} --calendar 2025-01-01:2027-12-31"
    )
    assert "1096 rows, of which 1000 are shown" in limited_output


def test_report_accepts_parameters_as_cli_options(run, landing):
    cost_command = (
        f"report cost_filtered --source {landing} --period 2025-01-01:2025-01-31"
    )
    assert "alpha" in run(cost_command)
    assert "alpha" not in run(f"{cost_command} --region South")
    billing_command = (
        f"report billed_cost_filtered --source {landing} --provision-state Active"
    )
    assert "alpha" in run(f"{billing_command} --operation-keys other scriptrun")
    assert "alpha" not in run(f"{billing_command} --operation-keys other")


def test_warehouse_maintenance_commands(spark, run, landing, tmp_path):
    job_args = f"--source {landing} --target {tmp_path}"
    target_args = f"--target {tmp_path}"
    run(f"load billing {job_args} --run-day 2025-01-10")
    assert run(f"status {target_args} --run-day 2025-01-10").splitlines()[:2] == [
        "billing: last day 2025-01-10, next nothing",
        "usage: last day None, next 2024-12-12 to 2025-01-09",
    ]
    assert (
        run(f"reload-late billing {job_args} --landed-from 2025-01-10")
        == "reloaded 1 days\n"
    )
    assert "2025-01-10" not in run(f"audit billing {job_args}")
    assert run(f"compact {target_args}") == f"{tmp_path}/billing: compacted 0 days\n"
    run(f"register {target_args} --schema upkeep")
    assert spark.table("upkeep.billing").count() == 1


@pytest.mark.parametrize("days", ["2025-02-01:2025-01-01", "2025-01-01", "soon:later"])
def test_rejects_invalid_date_range(days):
    with pytest.raises(SystemExit):
        parse_options(f"backfill usage --source a --target b --days {days}".split())
