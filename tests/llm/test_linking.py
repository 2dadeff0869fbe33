"""Tests for union-find and similarity linking within buckets of any size."""

import random

from meterbook.llm import linking, steps
from meterbook.llm.linking import SetSource, link_similar
from meterbook.llm.steps import save, write
from meterbook.llm.union_find import union_find
from tests.comparing import count_shuffled_rows
from tests.llm.corpora import find_jaccard_components


def link_in_single_bucket(
    spark, sets: dict[int, set], threshold_pct: int
) -> dict[int, int]:
    rows = [
        (0, node, len(elements), sorted(elements)) for node, elements in sets.items()
    ]
    schema = "bucket int, node bigint, size int, content array<int>"
    input_df = write(spark.createDataFrame(rows, schema))
    contents_df = input_df.select("node", "size", "content")
    source = SetSource(
        lambda nodes: contents_df.join(nodes, "node"),
        lambda content: content,
        threshold_pct,
    )
    roots = link_similar(input_df, source)
    return {node: node for node in sets} | dict(roots.rows.collect())


def test_union_find_merges_chains_and_stars_without_broadcast(
    as_if_large, monkeypatch, written_plans
):
    monkeypatch.setattr(steps, "BROADCAST_ROWS", -1)
    monkeypatch.setattr("meterbook.llm.union_find.LINKS_PER_TASK", 50)
    shuffled_nodes = random.Random(1).sample(range(100, 130), 30)
    edges = [(n + 1, n) for n in range(40)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(999, leaf) for leaf in range(200, 300)] * 2
    rows = [(max(edge), min(edge)) for edge in edges]
    roots = union_find(
        save(as_if_large.createDataFrame(rows, "node bigint, root bigint"))
    )
    nodes = {node for edge in edges for node in edge} - {0, 100, 200}
    assert sorted(roots.rows.collect()) == [
        (n, min(n // 100, 2) * 100) for n in sorted(nodes)
    ]
    assert not any("Broadcast" in plan for plan in written_plans)


def test_large_bucket_preserves_all_links(spark, native):
    rng, sets = random.Random(2), {}
    for node in range(200):
        base = sets[rng.randrange(node)] if node > 9 else set(rng.sample(range(80), 20))
        sets[node] = base ^ set(rng.sample(range(80), rng.randint(1, 9)))
    expected = find_jaccard_components(sets, 80)
    assert 20 < len(set(expected.values())) < 120
    assert link_in_single_bucket(spark, sets, 80) == expected


def test_near_duplicates_and_shared_passage_need_few_comparisons_per_set(
    spark, monkeypatch
):
    comparison_counts = []
    verify = linking._Verifier.links_among

    def count_and_verify(verifier, pairs):
        comparison_counts.append(pairs.select("node", "other").distinct().count())
        return verify(verifier, pairs)

    monkeypatch.setattr(linking._Verifier, "links_among", count_and_verify)
    passage = set(range(-100, 0))
    near_duplicates = {
        node: passage - {-1 - node % 100} | {node} for node in range(300)
    }
    supersets = {
        node: passage | set(range(100 * node, 100 * node + 40))
        for node in range(300, 600)
    }
    roots = link_in_single_bucket(spark, near_duplicates | supersets, 80)
    assert roots == dict.fromkeys(near_duplicates, 0) | {
        node: node for node in supersets
    }
    assert sum(comparison_counts) <= 5 * len(roots)


def test_shared_passage_is_not_shuffled_once_per_set(spark):
    passage, roots = set(range(-2000, 0)), {}
    sets = {
        node: passage | set(range(300 * node, 300 * node + 300)) for node in range(60)
    }
    shuffled_row_count = count_shuffled_rows(
        spark, lambda: roots.update(link_in_single_bucket(spark, sets, 80))
    )
    assert roots == {node: node for node in sets}
    assert shuffled_row_count < len(passage) * len(sets)


def test_rank_collisions_preserve_all_links(spark, monkeypatch):
    monkeypatch.setattr(linking, "_rank", lambda element, frequency: element % 5)
    rng = random.Random(3)
    bases = [set(rng.sample(range(60), 20)) for _ in range(8)]
    sets = {
        n: bases[n % 8] ^ set(rng.sample(range(60), rng.randint(1, 4)))
        for n in range(48)
    }
    expected = find_jaccard_components(sets, 80)
    assert 8 < len(set(expected.values())) < 40
    assert link_in_single_bucket(spark, sets, 80) == expected
