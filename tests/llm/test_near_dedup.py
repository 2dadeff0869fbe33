"""Tests for near-duplicate document grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa

from meterbook.llm.near_dedup import CirculantMinHash, near_duplicate_groups
from meterbook.llm.queries import near_duplicates
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    STATEMENTS,
    find_jaccard_components,
    documents,
    edited,
    generate_words,
)


def shingles(text: str | None) -> set:
    words = corpora.split_words(corpora.ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def test_minhash_signatures_approximate_jaccard_similarity():
    rng = random.Random(1)
    minhash = CirculantMinHash()
    errors = []
    for n_edits in range(0, 400, 10):
        words = generate_words(rng, 1500)
        texts = " ".join(words), " ".join(edited(rng, words, n_edits))
        signature_a, signature_b = map(
            minhash.signature, minhash.shingle_sets(pa.array(texts))
        )
        sets = list(map(shingles, texts))
        errors.append(
            np.mean(signature_a == signature_b)
            - len(sets[0] & sets[1]) / len(sets[0] | sets[1])
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


def test_handles_transitive_matches_large_clusters_and_edge_case_texts(spark):
    rng = random.Random(2)
    texts = [generate_words(rng, rng.choice([2, 5, 30, 200])) for _ in range(40)] + [
        generate_words(rng, 150)
    ]
    texts += [edited(rng, texts[40], rng.randint(0, 5)) for _ in range(80)]
    for _ in range(120):
        texts.append(edited(rng, rng.choice(texts), rng.randint(0, 2)))
    long_doc = generate_words(rng, 50_000)
    threshold_doc = generate_words(rng, 14)
    texts += [
        long_doc,
        edited(rng, long_doc, 100),
        long_doc[:25_000] + generate_words(rng, 25_000),
        threshold_doc,
        threshold_doc[:12],
    ]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["ONE", "ünï σίσυφος 😀 x"]
    )
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    roots = find_jaccard_components(sets, 80)
    expected = [(n, len(sets[n]), roots[n], n == roots[n]) for n, _ in rows + rows[:3]]
    expected += [(None, 1, roots[rows[-2][0]], False), (None, 1, None, True)]
    input_df = documents(
        spark, rows + rows[:3] + [(None, "one"), (None, "quite alone")]
    )
    assert_same_rows(collect_sorted_rows(near_duplicate_groups(input_df)), expected)


def test_sample_results_match_reference_sql(spark, sample):
    expected = (
        corpora.connect_duckdb(sample).sql(STATEMENTS["near_duplicates"]).fetchall()
    )
    assert_same_rows(collect_sorted_rows(near_duplicates(spark, sample)), expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
