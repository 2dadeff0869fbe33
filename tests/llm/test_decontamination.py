"""Tests for benchmark contamination detection, using synthetic items and leaks."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterbook.llm import decontamination
from meterbook.llm.decontamination import (
    WINDOW_SIZES,
    SearchConfig,
    find_benchmark_items,
    compute_window_fingerprints,
)
from meterbook.llm.queries import benchmark_contamination, read_table
from tests.comparing import get_max_broadcast_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_words,
    with_clashing_columns,
)


def benchmark(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "item_id bigint, text string")
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def replace_words(rng: random.Random, words: list[str], positions) -> list[str]:
    """Return a copy of `words` with random words at the given positions."""
    return [
        f"{rng.getrandbits(28):07x}" if i in positions else word
        for i, word in enumerate(words)
    ]


def shingles_of(words: list[str]) -> list[tuple[str, ...]]:
    return list(zip(words, words[1:], words[2:]))


def search_brute_force(
    texts: list[list[str]], items: list[list[str]], min_similarity: float = 0.5
) -> dict:
    """Scan every window of every text and return each matching pair's similarity and start offset."""
    shingle_sets = [set(shingles_of(item)) for item in items]
    pairs = {}
    counts = Counter(
        shingle for item_shingles in shingle_sets for shingle in item_shingles
    )
    weights = {
        shingle: round(1000 * math.log1p(len(items) / count))
        for shingle, count in counts.items()
    }
    for doc_id, shingles in enumerate(map(shingles_of, texts)):
        for item_id, (item, item_shingles) in enumerate(zip(items, shingle_sets)):
            if item_shingles.isdisjoint(shingles):
                continue
            span, total_weight = len(item) + 2 * (len(item) // 4) - 2, sum(
                map(weights.get, item_shingles)
            )
            similarities = {
                start: sum(
                    map(
                        weights.get,
                        item_shingles.intersection(shingles[start : start + span]),
                    )
                )
                / total_weight
                for start, shingle in enumerate(shingles)
                if shingle in item_shingles
            }
            if (
                similarities[best_start := max(similarities, key=similarities.get)]
                >= min_similarity
            ):
                pairs[doc_id, item_id] = similarities[best_start], best_start
    return pairs


def run_search(
    spark, texts: list[list[str]], items: list[list[str]], search=SearchConfig()
) -> dict:
    doc_rows, item_rows = (
        enumerate(map(" ".join, word_lists)) for word_lists in (texts, items)
    )
    pairs = find_benchmark_items(
        documents(spark, doc_rows), benchmark(spark, item_rows), search
    )
    return {row[:2]: row[2:] for row in pairs.collect()}


def test_fingerprint_is_bitwise_majority_of_word_hashes(spark):
    texts_df = spark.createDataFrame(
        [(generate_words(random.Random(1), 50),)], "words array<string>"
    )
    rows = sorted(compute_window_fingerprints(texts_df, 31).drop("words").collect())
    hashes = [row.simhash_1 % 2**64 for row in rows]
    for size in WINDOW_SIZES:
        for row in rows[: 51 - size]:
            window = hashes[row.start : row.start + size]
            window[:7] = [
                word_hash << 9 * n | word_hash >> 64 - 9 * n
                for n, word_hash in enumerate(window[:7])
            ]
            bits = [
                bit
                for bit in range(64)
                if 2 * sum(word_hash >> bit & 1 for word_hash in window) > size
            ]
            assert row[f"simhash_{size}"] == to_signed_int64(
                sum(1 << bit for bit in bits)
            )


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(3, blocks=2), SearchConfig(3, blocks=4)]
)
def test_fingerprints_within_hamming_radius_share_a_join_key(spark, search):
    rng, pairs = random.Random(2), []
    for _ in range(2000):
        bits, flips = rng.getrandbits(64), rng.sample(range(64), search.radius)
        pairs.append(
            (
                to_signed_int64(bits),
                to_signed_int64(bits ^ sum(1 << bit for bit in flips)),
            )
        )
    index_keys = search.keys(F.col("item"), F.lit(7), search.radius // search.blocks)
    has_shared_key = F.arrays_overlap(
        F.array(*index_keys), F.array(*search.keys(F.col("window"), F.lit(7)))
    )
    assert (
        spark.createDataFrame(pairs, "item bigint, window bigint")
        .filter(~has_shared_key)
        .isEmpty()
    )


def test_finds_exact_reformatted_edited_and_partial_leaks(spark, native, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 10_000)
    rng = random.Random(3)
    items = [generate_words(rng, count) for count in range(14, 74, 3)]
    leak_transforms = {
        "exact": lambda item: item,
        "restyled": lambda item: [f"{word.upper()},\n" for word in item],
        "edited": lambda item: edited(rng, item, 1),
        "inserted": lambda item: [*item[:8], "well", *item[8:]],
        "mostly": lambda item: item[len(item) // 4 :],
        "shuffled": lambda item: rng.sample(item, len(item)),
        "a third": lambda item: item[: len(item) // 3],
    }
    rows = [
        (
            100 * kind + n,
            " ".join(
                generate_words(rng, n)
                + transform(item)
                + generate_words(rng, 40 * (n % 2))
            ),
        )
        for kind, transform in enumerate(leak_transforms.values())
        for n, item in enumerate(items)
    ]
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    pairs = find_benchmark_items(documents(spark, rows), benchmark_df)
    matches = {row.doc_id: row for row in pairs.collect()}
    assert {n: row.item_id for n, row in matches.items()} == {
        n: n % 100 for n, _ in rows if n < 500
    }
    for n, item in enumerate(items):
        assert matches[n][2:] == matches[100 + n][2:] == (1.0, n)
        assert matches[300 + n].similarity == pytest.approx(1 - 2 / (len(item) - 2))


def test_finds_all_long_items_with_every_8th_to_12th_word_replaced(spark, native):
    rng = random.Random(5)
    items = [generate_words(rng, count) for count in range(31, 61)]
    texts = [
        generate_words(rng, 20)
        + replace_words(rng, item, range(rng.randrange(step), len(item), step))
        for step in range(8, 13)
        for item in items
    ]
    expected = search_brute_force(texts, items)
    assert len(expected) == len(texts) and run_search(spark, texts, items) == expected


def test_finds_all_short_items_with_two_evenly_spaced_edits(spark, native):
    rng = random.Random(6)
    items = [generate_words(rng, count) for count in range(15, 31)]
    texts = [
        generate_words(rng, 20)
        + replace_words(rng, item, (len(item) // 3, 2 * len(item) // 3))
        for item in items * 5
    ]
    expected = search_brute_force(texts, items)
    assert len(expected) == len(texts) and run_search(spark, texts, items) == expected


@pytest.mark.parametrize("least", [0.25, 0.5, 0.75])
def test_results_for_rearranged_copies_match_brute_force(spark, least):
    rng, texts = random.Random(7), []
    template = generate_words(rng, 6)
    items = [
        template * (count % 3) + generate_words(rng, count) for count in range(3, 40)
    ]
    for item in items * 8:
        # Synthetic leak: split an edited copy in two, shuffle the parts and insert a gap.
        copy = edited(rng, item, rng.randint(0, 3))
        split_index = rng.randrange(len(item))
        first, second = rng.sample([copy[:split_index], copy[split_index:]], 2)
        gap = generate_words(rng, rng.randrange(len(item)))
        texts.append(
            first * rng.randint(1, 2)
            + gap
            + second
            + generate_words(rng, rng.randrange(9))
        )
    expected = search_brute_force(texts, items, least)
    assert (
        expected
        and run_search(spark, texts, items, SearchConfig(min_similarity=least))
        == expected
    )


def test_block_variants_are_not_broadcast_as_separate_rows(spark):
    rng = random.Random(8)
    items = [" ".join(generate_words(rng, 60)) for _ in range(80)]
    benchmark_df = benchmark(spark, enumerate(items))
    pairs = find_benchmark_items(documents(spark, [(1, items[5])]), benchmark_df)
    assert collect_sorted_rows(pairs) == [(1, 5, 1.0, 0)]
    assert get_max_broadcast_rows(pairs) <= 2**18


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(3, blocks=2), SearchConfig(3, blocks=4)]
)
def test_sharded_index_finds_exactly_the_windows_within_hamming_radius(
    spark, search, monkeypatch
):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 1000)
    rng = random.Random(9)
    items = [generate_words(rng, 15) for _ in range(80)]
    copies = [replace_words(rng, item, (4, 10)) for item in items * 20]
    texts_df = spark.createDataFrame(
        enumerate(copies), "doc_id int, words array<string>"
    )
    items_df = spark.createDataFrame(enumerate(items), "item int, words array<string>")

    def build_windows(df, id_col: str):
        unpivot_expr = "stack(2, 7, simhash_7, 15, simhash_15) AS (size, simhash)"
        windows_df = compute_window_fingerprints(df, 15).selectExpr(
            id_col, "start", unpivot_expr
        )
        return windows_df.filter("start + size <= 15").selectExpr(
            id_col, "size", f"simhash AS of_{id_col}"
        )

    pairs = build_windows(texts_df, "doc_id").join(
        build_windows(items_df, "item"), "size"
    )
    pairs_within_radius = pairs.filter(
        f"bit_count(of_doc_id ^ of_item) <= {search.radius}"
    )
    candidates = decontamination._find_simhash_candidates(
        texts_df, items_df.withColumn("item_words", F.lit(15)), search
    )
    expected = set(pairs_within_radius.select("doc_id", "item").collect())
    assert expected and set(candidates.select("doc_id", "item").collect()) == expected


def test_handles_edge_case_rows_long_texts_and_shared_template(spark):
    rng = random.Random(4)
    template = " ".join(generate_words(rng, 16))
    items = [f"{template} {' '.join(generate_words(rng, 10))}" for _ in range(20)]
    item_rows = [
        *enumerate(items),
        (0, items[0]),
        (None, "two words"),
        (50, None),
        (51, "?!"),
    ]
    doc_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, template),
        (11, "Two words"),
        (None, items[1]),
    ]
    doc_rows += [(12, items[2])] * 2 + [
        (13, " ".join([*generate_words(rng, 100_000), items[0], items[0]]))
    ]
    assert collect_sorted_rows(
        find_benchmark_items(documents(spark, doc_rows), benchmark(spark, item_rows))
    ) == [
        (11, None, 1.0, 0),
        (12, 2, 1.0, 0),
        (13, 0, 1.0, 100_000),
        (None, 1, 1.0, 0),
    ]


def test_flags_exactly_the_sample_documents_that_contain_an_item(spark, sample):
    items = read_table(spark, sample, "benchmark").collect()
    expected = {
        document.doc_id: [item.item_id for item in items if item.text in document.text]
        for document in read_table(spark, sample, "documents").collect()
    }
    result = benchmark_contamination(spark, sample).select("doc_id", "item_ids")
    assert any(expected.values()) and dict(result.collect()) == expected


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a b c")]), ([(1, "a b c")], [])]
)
def test_empty_input_returns_no_pairs(spark, texts, items):
    assert find_benchmark_items(
        documents(spark, texts), benchmark(spark, items)
    ).isEmpty()
