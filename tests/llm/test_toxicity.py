"""Tests for toxic passage detection. The insults are synthetic nonsense words."""

import random

import numpy as np
import pytest

from meterbook.llm.queries import read_table, toxicity_scores
from meterbook.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
)

INSULTS = ["grumbleton", "grumblehead", "snarf", "blörk"]
RARE_WORDS = [f"{n}rare" for n in range(30)]


def labels(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, toxic int")
    )


def insert_insults(rng: random.Random, words: list[str]) -> list[str]:
    words = list(words)
    for insult in rng.choices(INSULTS, k=rng.randint(2, 4)):
        words.insert(rng.randrange(len(words)), insult)
    return words


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [generate_words(rng, rng.randint(20, 300)) for _ in range(400)]
    texts = [
        insert_insults(rng, words) if n < 60 else words for n, words in enumerate(texts)
    ]
    texts += [insert_insults(rng, RARE_WORDS)] * 30
    label_rows = [(n, int(n < 60 or n >= 400)) for n in range(430)]
    label_rows += [(0, 0), (1, 1), (70, None), (None, 1), (9999, 1), (500, 0)]
    rows = [*enumerate(map(" ".join, texts)), (500, None), (None, "snarf")]
    return fit_toxicity(documents(spark, rows), labels(spark, label_rows))


def test_maximal_segments_match_recursive_definition():
    def brute_force(scores: list[int], low: int, high: int) -> list[tuple]:
        spans = [(a, b) for a in range(low, high) for b in range(a, high)]
        candidates = [(sum(scores[a : b + 1]), a - b, a, b) for a, b in spans]
        total, _, first, last = max(candidates, default=(0, 0, 0, 0))
        if total <= 0:
            return []
        left = brute_force(scores, low, first)
        right = brute_force(scores, last + 1, high)
        return [*left, (first, last, total), *right]

    rng = random.Random(2)
    for _ in range(500):
        scores = [rng.randint(-5, 4) for _ in range(rng.randint(0, 25))]
        assert find_maximal_segments(np.array(scores, float)) == brute_force(
            scores, 0, len(scores)
        )


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(3)
    clean = [generate_words(rng, rng.randint(20, 3000)) for _ in range(50)] + [
        RARE_WORDS
    ]
    toxic = [insert_insults(rng, words[:300]) for words in clean] + [
        ["Grumblefoot!", "GRUMBLER"]
    ]
    rows = list(enumerate(map(" ".join, clean + toxic)))
    scored = sorted(score_toxicity(documents(spark, rows), model).collect())
    assert [row.predicted for row in scored] == [0] * len(clean) + [1] * len(toxic)


def test_locates_all_toxic_passages_in_long_text(spark, model):
    filler = " ".join(generate_words(random.Random(4), 40_000))
    passages = ["Snarf, you 😀 blörk", "grumbleton and grumblehead"]
    text = f"İ {filler} {passages[0]}! {filler} {passages[1]}"
    _, scored = sorted(
        score_toxicity(documents(spark, [(0, "é"), (1, text)]), model).collect()
    )
    assert [text[span.start : span.stop] for span in scored.passages] == passages
    assert scored.predicted == 1 and all(
        0 <= span.p_value < 0.01 for span in scored.passages
    )


def test_edge_case_and_duplicate_rows_score_as_non_toxic(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert len(scored) == len(rows) and all(0 < row.score < 0.5 for row in scored)
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, marks):
    docs_df = documents(spark, [(1, "snarf snarf")])
    assert (
        score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, marks)))
        .first()
        .predicted
        == 0
    )


def test_held_out_precision_and_recall_on_sample_data(spark, sample):
    folder = sample.with_name("sf0.1")
    labeled_df = toxicity_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    outcomes = labeled_df.filter("held_out").select("toxic", "predicted").collect()
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.9 * (
        true_pos + false_pos
    )
