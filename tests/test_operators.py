"""Generic operators, run over multiple partitions and checked against brute-force results."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterbook.operators.clustering import cluster_points
from meterbook.operators.graphs import connected_components, follow_chains
from meterbook.operators.joins import (
    attach,
    attach_salted,
    build_hot_key_condition,
    prefilter_by_bloom_filter,
)
from meterbook.operators.merge import (
    DuplicateKeyError,
    keep_latest,
    require_unique,
    upsert,
)
from meterbook.operators.nearest import add_nearest_match
from meterbook.operators.ordering import add_running_totals, get_top_n_per_group
from meterbook.operators.partitioning import repartition_by_key
from tests.comparing import (
    assert_same_rows,
    get_final_plan,
    get_max_broadcast_rows,
    collect_sorted_rows,
)


def test_attach_is_null_safe(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("", 3)], "key string, n int")
    lookup = spark.createDataFrame(
        [("a", "x"), (None, "y")], "key string, label string"
    )
    expected = [("a", 1, "x"), (None, 2, "y"), ("", 3, None)]
    assert_same_rows(collect_sorted_rows(attach(df, lookup, ["key"])), expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_attach_uses_skew_join_when_lookup_is_too_large_to_broadcast(as_if_large, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    df = as_if_large.range(0, 60_000, numPartitions=8).select(
        key, F.rand(1).alias("load")
    )
    lookup = as_if_large.range(5000).groupBy(key).count()
    joined = attach(df, lookup, ["key"], how)
    assert "skew=true" in get_final_plan(joined)
    assert joined.count() == 60_000


def test_single_file_input_is_repartitioned_when_joined_to_multi_file_table(
    spark, tmp_path
):
    spark.range(0, 100, numPartitions=1).write.parquet(f"{tmp_path}/batch")
    spark.range(90, 200, numPartitions=9).write.parquet(f"{tmp_path}/stored")
    batch, stored = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("batch", "stored")
    )
    partition_ids = repartition_by_key(
        batch.join(stored, "id", "left_anti"), "id"
    ).select(F.spark_partition_id())
    assert len(partition_ids.collect()) == 90 and len(set(partition_ids.collect())) == 4


def test_salting_distributes_hot_key_too_compressible_for_skew_join(as_if_large):
    df = as_if_large.range(3000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 500) AS key"
    )
    lookup = as_if_large.range(400).selectExpr("nullif(id, 0) AS key", "-id AS value")
    joined = attach_salted(
        df, lookup, ["key"], hot=build_hot_key_condition(df, ["key"])
    )
    result = joined.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:3] for row in result], collect_sorted_rows(attach(df, lookup, ["key"]))
    )
    assert max(Counter(row.task for row in result).values()) < 1000


def test_salting_replicates_only_hot_keys_of_large_lookup(spark):
    df = spark.range(90_000).selectExpr("id", "int(if(id % 3 = 0, 7, id % 500)) AS key")
    lookup = spark.range(5000).selectExpr("id AS key", "-id AS value")
    matched = attach_salted(df, lookup, ["key"]).selectExpr("count_if(value = -key)")
    assert collect_sorted_rows(matched) == [(90_000,)]
    assert 5000 < get_max_broadcast_rows(matched) < 10_000


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    hashes = spark.range(10_000).select("id", F.xxhash64("id").alias("key"))
    candidate_ids = {
        row.id
        for row in prefilter_by_bloom_filter(
            hashes, hashes.where("id < 500"), "key"
        ).collect()
    }
    assert set(range(500)) <= candidate_ids and len(candidate_ids) < 510


def test_keep_latest_returns_entire_latest_row(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, None),
        ("a", 2, 0, "tied"),
        (None, 1, 1, "only"),
    ]
    df = spark.createDataFrame(rows, "key string, major int, minor int, value string")
    latest = keep_latest(df, ["key"], ["major", "minor"])
    assert_same_rows(
        collect_sorted_rows(latest), [("a", 2, 1, None), (None, 1, 1, "only")]
    )


def test_upsert_matches_sql_merge_semantics(spark):
    schema = "key string, value int"
    target = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], schema)
    changes = spark.createDataFrame([("a", None), ("c", 6), (None, 7)], schema)
    expected = [("a", None), ("a", None), ("b", 3), (None, 4), ("c", 6), (None, 7)]
    assert_same_rows(collect_sorted_rows(upsert(target, changes, "key")), expected)
    require_unique(changes, "key")
    with pytest.raises(DuplicateKeyError, match="'a'"):
        require_unique(target, "key")


def test_upsert_broadcasts_only_changes(spark, tmp_path):
    path = str(tmp_path / "target")
    spark.range(5000).selectExpr("string(id) AS key", "0 AS value").write.parquet(path)
    changes = spark.createDataFrame([("7", 1), ("new", 2)], "key string, value int")
    merged = upsert(spark.read.parquet(path), changes, "key")
    assert collect_sorted_rows(merged.groupBy("value").count()) == [
        (0, 4999),
        (1, 1),
        (2, 1),
    ]
    assert get_max_broadcast_rows(merged) <= 2


def test_running_totals_accumulate_across_partitions(as_if_large):
    values = random.Random(1).sample(range(-5000, 5000), 3000)
    df = as_if_large.createDataFrame([(value,) for value in values], "value int")
    amounts = {"rank": F.lit(1), "total": F.col("value") / 2}
    result = add_running_totals(df, [F.col("value").desc()], amounts)
    ordered = sorted(values, reverse=True)
    expected = zip(ordered, range(1, 3001), accumulate(value / 2 for value in ordered))
    assert_same_rows(collect_sorted_rows(result), expected)


def test_top_n_applies_partial_limit_before_shuffle(as_if_large):
    df = as_if_large.range(1000).withColumn("group", F.col("id") % 2)
    top = get_top_n_per_group(df, ["group"], [F.col("id").desc()], 2, "rank")
    assert collect_sorted_rows(top) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]
    assert "row_number(), 2, Partial" in get_final_plan(top)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = list(zip(path, path[1:])) + [(250, node) for node in range(200, 300)]
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(200)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    result = connected_components(
        spark.createDataFrame(edges + edges[:5], "a int, b int")
    )
    assert_same_rows(collect_sorted_rows(result), expected)


def test_follow_chains_handles_terminal_nodes_merges_and_cycles(spark):
    rng = random.Random(3)
    successors = {node: node + 1 for node in range(140)} | {
        69: None,
        139: 137,
        140: 140,
    }
    successors |= {
        node: rng.choice([None, *range(200, 260)]) for node in range(200, 260)
    }
    expected = []
    for node in successors:
        path = [node]
        while successors[path[-1]] not in (None, *path):
            path.append(successors[path[-1]])
        expected.append((node, path[-1], len(path), sum(path)))
    rows = [(node, successor, node) for node, successor in successors.items()]
    edges = spark.createDataFrame(rows, "node bigint, successor bigint, weight bigint")
    assert_same_rows(collect_sorted_rows(follow_chains(edges)), expected)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(prev[j] + 1, row[-1] + 1, prev[j - 1] + (left_char != right_char))
            )
    return row[-1]


@pytest.mark.side_by_side
@pytest.mark.parametrize("known_count", [0, 3, 60])
def test_finds_nearest_match_at_any_edit_distance(spark, known_count):
    rng = random.Random(4)

    def make_random_strings(count: int) -> set[str]:
        return {"".join(rng.choices("abc", k=rng.randrange(25))) for _ in range(count)}

    queries = make_random_strings(80) | {"", "z" * 500}
    candidates = make_random_strings(known_count)
    best = {
        q: min(((edit_distance(q, c), c) for c in candidates), default=(None, None))
        for q in queries
    }
    result = add_nearest_match(
        spark.createDataFrame([(text,) for text in queries], "text string"),
        "text",
        spark.createDataFrame([(text,) for text in candidates], "text string"),
    )
    assert_same_rows(
        collect_sorted_rows(result), [(text, *reversed(best[text])) for text in queries]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("point_count", [1, 2, 200])
def test_points_are_assigned_to_nearest_centroid(spark, point_count):
    rng = np.random.default_rng(5)
    base_points = np.eye(6)[rng.integers(0, 4, point_count)]
    points = np.repeat(
        base_points + rng.choice([0, 0, 0.1], (point_count, 6)), 2, axis=0
    )
    rows = [
        (int(p), f"axis {a}", float(points[p, a])) for p, a in zip(*points.nonzero())
    ]
    coordinates = spark.createDataFrame(rows, "point int, axis string, value double")
    result = cluster_points(coordinates, clusters=4).toPandas().sort_values("point")

    labels = result["cluster"].to_numpy()
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in set(labels)]
    )
    min_distances = np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
    assert result["distance"].to_numpy() == pytest.approx(min_distances, abs=1e-6)
    assert min_distances.max() < 0.3
    assert list(labels[::2]) == list(labels[1::2])
