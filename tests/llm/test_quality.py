"""Tests for quality rules that filter lines first. All texts, including junk lines, are synthetic."""

import random
from collections import Counter

from meterbook.llm.quality import QualityRules, clean_documents
from meterbook.llm.queries import document_quality, read_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    STATEMENTS,
    connect_duckdb,
    documents,
    generate_words,
    split_words,
)

PARAGRAPH = " ".join(generate_words(random.Random(1), 60)) + "."
JUNK = {
    "navigation": "Home | News | About us | Contact.",
    "boilerplate": "© Example Ltd. All Rights Reserved.",
    "punctuation": "Read more",
}


def measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols, is_repetitive = sum(map((text or "").count, "#*$%&|<>")), 2 * len(
        repeated_positions
    ) > len(words)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or is_repetitive


def test_metrics_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\nx\n \n \nx ",
        " ".join(generate_words(rng, 100_000)),
    ]
    texts += [
        "".join(rng.choices("ab#é  \n", k=rng.randint(0, 400))) for _ in range(100)
    ]
    rows = [*enumerate(texts), (None, PARAGRAPH), (None, PARAGRAPH)]
    actual = [
        row[:7] for row in collect_sorted_rows(clean_documents(documents(spark, rows)))
    ]
    assert_same_rows(actual, [(doc_id, *measures(text)) for doc_id, text in rows])


def test_each_rule_removes_only_matching_lines(spark):
    lines = [
        *JUNK.values(),
        "BUY!! NOW!! $$$ CHEAP.",
        "",
        f"Our terms of use say {PARAGRAPH} And",
    ]
    (cleaned,) = clean_documents(documents(spark, [(1, "\n".join(lines))])).collect()
    assert cleaned.text == "\n".join(lines[-2:]) and cleaned.kept
    assert [cleaned[f"n_{rule}_lines"] for rule in JUNK] == [1, 1, 2]
    assert cleaned.lost_share == len("".join(lines[:4])) / len("".join(lines))


def test_rejects_document_when_too_much_text_is_removed(spark):
    rows = [(1, "Stays.\ngoes"), (2, "Stays.\ngoes on"), (3, "a b c. a b c. a b c.")]
    quality_df = clean_documents(documents(spark, rows), QualityRules(min_words=1))
    expected = [(1, False, True), (2, False, False), (3, True, False)]
    assert (
        collect_sorted_rows(quality_df.select("doc_id", "base_failed", "kept"))
        == expected
    )


def test_sample_results_match_reference_sql_and_quality_labels(spark, sample):
    quality_df = document_quality(spark, sample)
    assert "Exchange" not in get_physical_plan(
        quality_df
    ) and "Python" not in get_physical_plan(quality_df)
    rows = quality_df.collect()
    expected = (
        connect_duckdb(sample).sql(STATEMENTS["base_quality_measures"]).fetchall()
    )
    assert_same_rows([row[:7] for row in rows], expected)
    labels = dict(
        read_table(spark, sample, "labels").select("doc_id", "quality").collect()
    )
    label_matches = [
        r.kept == labels[r.doc_id]
        for r in rows
        if r.doc_id in labels and not r.base_failed
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches)


def test_empty_input_returns_no_rows(spark):
    assert clean_documents(documents(spark, [])).isEmpty()
