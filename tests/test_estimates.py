"""Tests for approximate and ML-based reports against exact results and held-out days."""

from datetime import datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterbook.plans import planning
from meterbook.sources.landing import Landing
from tests.comparing import assert_same_rows, collect_sorted_rows

ITEM_KEY_COLUMNS = ["workspace_id", "item_kind", "item_name"]


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_usage_records(folder) -> pd.DataFrame:
    return pd.read_parquet(folder / "usage_records.parquet")


def test_active_counts_are_within_five_percent(spark, folder):
    usage_pdf = (
        read_usage_records(folder)
        .dropna(subset=["capacity_id", "usage_ts", *ITEM_KEY_COLUMNS])
        .query("sum_cu > 0")
    )
    items_by_group: dict[tuple, set] = {}
    for row in usage_pdf.itertuples():
        for group_key in product(
            [row.capacity_id, None], [row.usage_ts.date().replace(day=1), None]
        ):
            items_by_group.setdefault(group_key, set()).add(
                (row.workspace_id, row.item_kind, row.item_name)
            )

    actual = collect_sorted_rows(planning.approx_active_items(spark, folder))
    assert len(actual) == len(items_by_group)
    for capacity_id, month, *estimates in actual:
        active_items = items_by_group[capacity_id, month]
        exact_counts = [
            len(active_items),
            len({workspace_id for workspace_id, *_ in active_items}),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_percentiles_are_within_rank_tolerance(spark, folder):
    usage_pdf = read_usage_records(folder).dropna(subset=["sum_cu"])
    usage_pdf["key"] = (
        usage_pdf["operation_name"].str.replace("[^a-zA-Z]", "", regex=True).str.lower()
    )
    groups: dict[tuple, list] = {}
    for row in usage_pdf.sort_values("sum_cu").itertuples():
        groups.setdefault((row.item_kind, row.key), []).append(row.sum_cu)

    actual = collect_sorted_rows(planning.approx_usage_percentiles(spark, folder))
    assert len(actual) == len(groups)
    for item_kind, key, count, *estimates in actual:
        values = groups[item_kind, key]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_forecast_beats_previous_month_baseline_on_held_out_days(spark, sample):
    april_pdf = planning.capacity_usage_forecast(spark, sample).toPandas()
    predictions = april_pdf[["forecast_hours", "baseline_hours"]]
    errors = predictions.sub(april_pdf["actual_hours"], axis=0).abs().sum()
    assert april_pdf["capacity_id"].nunique() >= 20
    assert errors["forecast_hours"] <= 0.9 * errors["baseline_hours"]


def test_forecast_has_no_data_leakage_from_target_month(spark, sample):
    usage_df = Landing(spark, sample)["usage_records"]
    history = {
        "usage_records": usage_df.where(F.col("usage_ts") < str(datetime(2025, 4, 1)))
    }
    with_future_df, without_future_df = (
        planning.capacity_usage_forecast(spark, source).drop("actual_hours")
        for source in (sample, history)
    )
    assert_same_rows(
        collect_sorted_rows(with_future_df), collect_sorted_rows(without_future_df)
    )


def test_segments_have_low_inertia_and_assign_workspaces_to_nearest_centroid(
    spark, folder
):
    usage_pdf = read_usage_records(folder).query("sum_cu > 0")
    cu_by_kind = usage_pdf.pivot_table(
        "sum_cu", "workspace_id", "item_kind", aggfunc="sum", fill_value=0
    )
    profiles = cu_by_kind.div(cu_by_kind.sum(axis=1), axis=0)

    segments_pdf = planning.workspace_usage_segments(spark, folder).toPandas()
    segments_pdf = segments_pdf.set_index("workspace_id").sort_index()
    assert list(segments_pdf.index) == list(profiles.index)
    assert set(segments_pdf["segment"]) <= set(range(5))
    assert list(segments_pdf["cu_hours"]) == pytest.approx(
        list(cu_by_kind.sum(axis=1) / 3600)
    )

    centroids = profiles.groupby(segments_pdf["segment"]).mean().to_numpy()
    min_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert list(segments_pdf["distance"]) == pytest.approx(
        list(min_distances), abs=1e-6
    )
    assert (min_distances**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
