"""Streaming jobs: late data, cross-batch corrections and recovery from a crash before each write."""

import shutil
import tempfile
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meterbook.model.star import open_model
from meterbook.plans.quality import repeated_fact_rows
from meterbook.sources.landing import Landing
from meterbook.streaming import base
from meterbook.streaming.base import StreamJob
from meterbook.streaming.billing import BilledTotals
from meterbook.streaming.costs import MeterCost, WorkspaceCost
from meterbook.streaming.storage import StorageLevels
from meterbook.streaming.usage import DailyUsage, OverloadAlerts
from tests import builders as b
from tests.comparing import assert_same_rows, collect_sorted_rows, count_shuffled_rows

TENTH = date(2025, 1, 10)
ELEVENTH = date(2025, 1, 11)
METER = ("alpha", "batchunits")
U2_DAILY_UNIT_SECONDS = 2 * 86_400.0


@dataclass
class StreamScenario:
    """Two input batches, the expected result after each, and the tables the second batch writes."""

    make: Callable[..., StreamJob]
    first: dict[str, list[dict]]
    after_first: list[tuple]
    second: dict[str, list[dict]]
    after_second: list[tuple]
    writes: list[str]
    static: dict[str, list[dict]] = field(default_factory=dict)


def make_alert(start: str, load_ratio: float) -> tuple:
    start_ts = b.at(start)
    return (
        "C1",
        start_ts,
        start_ts.replace(day=start_ts.day + 1),
        U2_DAILY_UNIT_SECONDS * load_ratio,
        load_ratio,
    )


SCENARIOS = {
    "a repeat counts once, however late": StreamScenario(
        lambda spark, folder, _: DailyUsage(spark, folder),
        {"usage_records": [b.usage(), b.usage(landed="2025-01-11"), b.usage(None)]},
        [(TENTH, "C1", "W1", "scriptrun", 1, 3600.0, 60.0)],
        {"usage_records": [b.usage(landed="2026-01-01"), b.usage(sum_cu=None)]},
        [(TENTH, "C1", "W1", "scriptrun", 2, 3600.0, 120.0)],
        writes=["daily", "counted"],
    ),
    "a correction withdraws alerts": StreamScenario(
        OverloadAlerts,
        {
            "usage_records": [
                b.usage("2025-01-10 18:00", sum_cu=U2_DAILY_UNIT_SECONDS * 1.5)
            ]
        },
        [make_alert(f"2025-01-10 {hour}:00", 1.5) for hour in ("00", "06", "12", "18")],
        {
            "usage_records": [
                b.usage("2025-01-10 17:59", sum_cu=-U2_DAILY_UNIT_SECONDS / 2)
            ]
        },
        [make_alert("2025-01-10 18:00", 1.5)],
        writes=["steps", "alerts"],
    ),
    "a correction lowers an old peak": StreamScenario(
        lambda spark, folder, _: StorageLevels(spark, folder),
        {
            "storage_records": [
                b.storage(f"2025-01-{day:02}") for day in (9, 9, 10, 10, 10, 11)
            ]
        },
        [("W1", ELEVENTH, 30.0, 90.0)],
        {
            "storage_records": [
                b.storage(static_storage_in_gb=-80.0),
                b.storage(workspace_id="W2"),
            ]
        },
        [("W1", ELEVENTH, 30.0, 60.0), ("W2", TENTH, 30.0, 30.0)],
        writes=["daily", "monthly", "levels"],
    ),
    "a newer figure replaces, an older one does not": StreamScenario(
        lambda spark, folder, _: BilledTotals(spark, folder),
        {
            "billing_responses": [
                b.make_response(
                    1,
                    b.make_response_body(
                        [b.make_response_row(), b.make_response_row(day=20250111)]
                    ),
                )
            ]
        },
        [("alpha", date(2025, 1, 1), 2, 16.0, 8.0)],
        {
            "billing_responses": [
                b.make_response(
                    2,
                    b.make_response_body([b.make_response_row(1)]),
                    fetched="2025-02-01",
                ),
                b.make_response(
                    3,
                    b.make_response_body([b.make_response_row(99, day=20250111)]),
                    fetched="2025-01-01",
                ),
                b.make_response(4, None),
            ]
        },
        [("alpha", date(2025, 1, 1), 2, 9.0, 8.0)],
        writes=["set_aside", "newest_figures", "totals"],
    ),
    "repeated and unpriced rows are all counted": StreamScenario(
        WorkspaceCost,
        {
            "usage_records": [
                b.usage(),
                b.usage(sum_cu=None),
                b.usage(workspace_id=None),
            ]
        },
        [("W1", TENTH, 1, 1, 1.0, 2.0)],
        {"usage_records": [b.usage(), b.usage("2025-01-11")]},
        [("W1", TENTH, 2, 1, 2.0, 4.0), ("W1", ELEVENTH, 0, 1, 0.0, 0.0)],
        writes=["costs"],
        static={"cost_lines": [b.line()]},
    ),
    "usage waits for its bill and follows corrections": StreamScenario(
        MeterCost,
        {"usage_records": [b.usage(), b.usage("2025-01-11")], "cost_lines": [b.line()]},
        [(TENTH, *METER, 1.0, 2.0, 2.0), (ELEVENTH, *METER, 1.0, None, None)],
        {
            "usage_records": [b.usage()],
            "cost_lines": [
                b.line(20250111),
                b.line(pre_tax_cost=-6.0, usage_quantity=0.0),
            ],
        },
        [(TENTH, *METER, 2.0, 0.5, 1.0), (ELEVENTH, *METER, 1.0, 2.0, 2.0)],
        writes=["bill", "hours", "costs"],
    ),
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("story", SCENARIOS.values(), ids=SCENARIOS)
def test_stream_recovers_from_failures_and_replays_idempotently(
    spark, tmp_path, stop, story
):
    root = Path(tempfile.mkdtemp(dir=tmp_path))
    folder = b.write_landing_tables(root / "landing", **story.static, **story.first)

    def run_stream() -> list[tuple]:
        job = story.make(spark, f"{root}/stream", open_model(spark, folder))
        return collect_sorted_rows(
            job.catch_up(*[Landing(spark, folder).stream(name) for name in job.inputs])
        )

    assert_same_rows(run_stream(), story.after_first)
    for name, rows in story.second.items():
        b.append_landing_file(folder, name, rows)
    for table in story.writes:
        stop.at(f"{root}/stream/{table}")
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream()
    assert_same_rows(run_stream(), story.after_second)

    # Spark replays the batch if it fails after the last write but before the checkpoint commit.
    job = story.make(spark, f"{root}/stream", open_model(spark, folder))
    replay = Landing(spark, b.write_landing_tables(root / "again", **story.second))
    job.apply(job.prepare(*[replay[name] for name in job.inputs]), batch_id=1)
    assert_same_rows(collect_sorted_rows(job.result()), story.after_second)


def test_invalid_responses_are_quarantined_once(spark, tmp_path):
    folder = b.write_landing_tables(
        tmp_path / "landing",
        billing_responses=[b.make_response(1, None, http_status=504)],
    )
    job = BilledTotals(spark, f"{tmp_path}/stream")
    batch = job.prepare(Landing(spark, folder)["billing_responses"])
    job.apply(batch, 0)
    job.apply(batch, 0)
    assert collect_sorted_rows(
        job.tables.set_aside.read().select("response_id", "reason")
    ) == [(1, "refused")]
    assert job.result().isEmpty()


def test_latest_storage_level_sums_same_day_records_across_batches(spark, tmp_path):
    folder = b.write_landing_tables(tmp_path / "landing", storage_records=[b.storage()])
    b.append_landing_file(folder, "storage_records", [b.storage()])
    stream = Landing(spark, folder).stream("storage_records", files_per_batch=1)
    levels = StorageLevels(spark, f"{tmp_path}/stream").catch_up(stream)
    assert collect_sorted_rows(levels) == [("W1", TENTH, 60.0, 60.0)]


def test_single_file_table_can_be_streamed(spark, tmp_path):
    (file,) = b.write_landing_tables(
        tmp_path / "landing", storage_records=[b.storage()]
    ).glob("storage_records*/*")
    shutil.copy(file, tmp_path / "storage_records.parquet")
    stream = Landing(spark, tmp_path).stream("storage_records")
    levels = StorageLevels(spark, f"{tmp_path}/stream").catch_up(stream)
    assert collect_sorted_rows(levels) == [("W1", TENTH, 30.0, 30.0)]


def test_window_spanning_midnight_aggregates_across_batches(spark, tmp_path):
    times = ["2025-01-11 05:00", "2025-01-10 07:00"]
    folder = b.write_landing_tables(tmp_path / "landing")
    job = OverloadAlerts(spark, f"{tmp_path}/stream", open_model(spark, folder))
    for time in times:
        b.append_landing_file(
            folder,
            "usage_records",
            [b.usage(time, sum_cu=U2_DAILY_UNIT_SECONDS * 0.75)],
        )
        alerts = job.catch_up(Landing(spark, folder).stream("usage_records"))
    assert collect_sorted_rows(alerts) == [make_alert("2025-01-10 06:00", 1.5)]


def test_state_file_count_stays_bounded_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(base, "MOST_PIECES", 2)
    folder = b.write_landing_tables(
        tmp_path / "landing", usage_records=[b.usage(sum_cu=U2_DAILY_UNIT_SECONDS / 2)]
    )
    job = OverloadAlerts(spark, f"{tmp_path}/stream", open_model(spark, folder))
    for batch_id in range(4):
        job.apply(job.prepare(Landing(spark, folder)["usage_records"]), batch_id)
    assert len(job.steps.read().inputFiles()) == 2
    assert collect_sorted_rows(job.result().select("load_ratio")) == [(2.0,)] * 4


def test_alerts_tolerate_sentinel_dates(spark, tmp_path):
    records = [
        b.usage("0001-01-01"),
        b.usage("9999-12-31"),
        b.usage(sum_cu=U2_DAILY_UNIT_SECONDS * 2),
    ]
    folder = b.write_landing_tables(tmp_path / "landing", usage_records=records)
    job = OverloadAlerts(spark, f"{tmp_path}/stream", open_model(spark, folder))
    assert job.catch_up(Landing(spark, folder).stream("usage_records")).count() == 4
    assert job.steps.days() == [date.min, TENTH, date.max]


def test_deduplication_ignores_landing_partition_columns(spark, tmp_path):
    records = [b.usage(), b.usage(landed="2025-01-11")]
    unpartitioned = Landing(
        spark, b.write_landing_tables(tmp_path / "flat", usage_records=records)
    )
    by_arrival = unpartitioned["usage_records"].withColumn(
        "arrival", F.to_date("landed_at")
    )
    by_arrival.write.partitionBy("arrival").parquet(f"{tmp_path}/usage_records.parquet")
    landing = Landing(spark, tmp_path)

    daily = DailyUsage(spark, f"{tmp_path}/stream").catch_up(
        landing.stream("usage_records")
    )
    assert collect_sorted_rows(daily.select("row_count")) == [(1,)]
    duplicates = repeated_fact_rows(
        spark, {**unpartitioned, "usage_records": landing["usage_records"]}
    )
    assert collect_sorted_rows(duplicates.select("landed_date", "surplus_rows")) == [
        (TENTH, 0),
        (ELEVENTH, 1),
    ]


def test_deduplication_shuffles_only_candidate_duplicates(as_if_large, tmp_path):
    records = [
        b.usage(f"2025-01-{10 + n % 2}", workspace_id=f"W{n}") for n in range(1500)
    ]
    first_batch, second_batch = (
        Landing(
            as_if_large, b.write_landing_tables(tmp_path / name, usage_records=rows)
        )["usage_records"]
        for name, rows in [
            ("first", records[:10]),
            ("second", records[5:] + records[-5:]),
        ]
    )
    job = DailyUsage(as_if_large, f"{tmp_path}/stream")
    job.apply(job.prepare(first_batch), 0)
    shuffled_rows = count_shuffled_rows(
        as_if_large, lambda: job.apply(job.prepare(second_batch), 1)
    )
    assert collect_sorted_rows(job.result().groupBy("row_count", "sum_cu").count()) == [
        (1, 3600.0, 1500)
    ]
    # Each record is shuffled once, for aggregation. Its hash is shuffled three times: to build the
    # Bloom filter, to check for duplicates and to be stored.
    assert shuffled_rows < 4.1 * len(records)
