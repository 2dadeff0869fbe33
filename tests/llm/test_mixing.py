"""Tests for mixing sources according to target weights."""

import random
from collections import Counter

import pytest

from meterbook.llm.mixing import MixtureLevel, allocate_leaf_budgets, mix_sources
from tests.llm.corpora import with_clashing_columns

MIXTURE_LEVELS = [
    MixtureLevel("domain", {"a": 3, "off": 0}),
    MixtureLevel("lang"),
    MixtureLevel("source", {"big": 2}),
]
LEAVES = {
    ("a", "en", "big"): 1000,
    ("a", "en", "small"): 10,
    ("a", "de", "small"): 100,
    ("b", None, "big"): 1000,
    ("off", "en", "big"): 1000,
}
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, domain string, lang string, source string"
)


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (80, [20, 10, 30, 20]),
        # The small English source is exhausted, so its shortfall goes only to its sibling.
        (400, [130, 20, 150, 100]),
        # German is also exhausted, so its shortfall is reallocated within the domain.
        (800, [380, 20, 200, 200]),
        # Budget moves to the other domain only once the entire domain is exhausted.
        (3500, [2000, 20, 200, 1280]),
        (9999, [2000, 20, 200, 2000]),
        (0, [0, 0, 0, 0]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, total, expected):
    leaves_df = spark.createDataFrame(
        LEAVES.items(), "path array<string>, tokens bigint"
    )
    budgets = allocate_leaf_budgets(
        leaves_df, MIXTURE_LEVELS, total, max_epochs=2
    ).collect()
    assert {tuple(leaf.path): leaf.budget for leaf in budgets} == dict(
        zip(LEAVES, expected)
    )


def test_samples_each_leaf_in_seeded_epoch_order_up_to_its_budget(spark, native):
    rng = random.Random(1)
    sources = enumerate(["small"] * 150 + ["big"] * 750)
    rows = [(n, "w " * rng.randint(1, 9), "a", "en", source) for n, source in sources]
    input_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    expected = set()
    for source, budget in {"big": 2000, "small": 1000}.items():
        for epoch in (0, 1):
            source_df = input_df.filter(input_df.source == source)
            source_df = source_df.selectExpr(
                f"xxhash64(7, {epoch}L, doc_id)", "doc_id", "text"
            )
            for _, doc_id, text in sorted(source_df.collect()):
                if budget > 0:
                    expected.add((doc_id, epoch))
                    budget -= len(text.split())
    mixed_rows = mix_sources(
        input_df.repartition(5), MIXTURE_LEVELS, total_tokens=3000, seed=7
    ).collect()
    assert sorted((row.doc_id, row.epoch) for row in mixed_rows) == sorted(expected)
    assert {row.source for row in mixed_rows if row.epoch == 1} == {"small"}


def test_handles_nulls_blanks_duplicates_long_texts_and_clashing_columns(spark):
    rows = [
        (1, None, "a", "en", "x"),
        (2, " ", "a", "en", "x"),
        (3, "never", "off", "en", "x"),
    ]
    rows += [(4, "one two", "a", "en", "x")] * 2 + [
        (None, "w " * 200_000, None, None, None)
    ]
    input_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    mixed_df = mix_sources(input_df, MIXTURE_LEVELS, total_tokens=10**9)
    assert sorted(mixed_df.columns) == sorted(input_df.columns)
    row_counts = Counter(
        map(tuple, mixed_df.select("doc_id", "epoch", "n_tokens", "path").collect())
    )
    duplicate_counts = {(4, epoch, 2, "extra"): 2 for epoch in (0, 1)}
    assert row_counts == duplicate_counts | {
        (None, epoch, 200_000, "extra"): 1 for epoch in (0, 1)
    }


def test_empty_input_returns_empty_mixture(spark):
    assert mix_sources(
        spark.createDataFrame([], DOCUMENT_SCHEMA), MIXTURE_LEVELS
    ).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("lang", {"en": -1})
