"""Tests for the n-gram model against a pure-Python Kneser-Ney reference implementation."""

import math
import random
import statistics
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from meterbook.llm import language_model
from meterbook.llm.hash_arrays import ShardedCountTable
from meterbook.llm.language_model import score_texts, train_language_model
from meterbook.llm.queries import language_model_scores
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, STATEMENTS, documents, generate_words


class ReferenceKneserNey:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        words = corpora.split_words(corpora.ascii_lower(text))
        tokens = [" start"] * (self.order - 1) + words + [" end"]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def estimate(self, n: Counter) -> list[float]:
        if not all(n[k] for k in (1, 2, 3, 4)):
            return [0, 0.5, 1, 1.5]
        y = n[1] / (n[1] + 2 * n[2])
        discounts = [
            0,
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        ]
        return [
            discount if discount > 0 else k / 2 for k, discount in enumerate(discounts)
        ]

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if ngram[1:]
            else 1 / (len(self.followers[()]) + 1)
        )
        if not (next_token_counts := self.followers[ngram[:-1]]):
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_token_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(token_count, 3)] for token_count in next_token_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_token_counts.values())

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_across_shards(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 3000)
    rng = random.Random(order)
    vocabulary = generate_words(rng, 300)
    weights = [1 / rank**1.2 for rank in range(1, 301)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 60)))
        for _ in range(90)
    ]
    train_texts = texts[:70] + texts[:5] + EDGE_CASE_TEXTS
    eval_texts = texts[60:] + EDGE_CASE_TEXTS + ["ONE unseen"]
    model = train_language_model(
        documents(spark, [(None, text) for text in train_texts]), order
    )
    reference = ReferenceKneserNey(train_texts, order)
    rows = [*enumerate(eval_texts), (None, ""), (None, "")]
    scores_df = score_texts(documents(spark, rows), model).select(
        "doc_id", "log10_probability"
    )
    assert_same_rows(
        collect_sorted_rows(scores_df),
        [(doc_id, reference.score(text)) for doc_id, text in rows],
    )
    context = reference.grams(texts[0])[-1][:-1]
    tokens = [*reference.followers[()], " unknown"]
    assert sum(
        reference.probability((*context, token)) for token in tokens
    ) == pytest.approx(1)


def test_long_training_text_has_lower_perplexity_than_shuffled_copy(spark):
    words = generate_words(random.Random(1), 100_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(2).sample(words, len(words)))),
    ]
    model = train_language_model(documents(spark, rows[:1] * 2))
    original, shuffled = sorted(score_texts(documents(spark, rows), model).collect())
    assert original.n_known == shuffled.n_known == 100_001
    assert 10 * original.perplexity < shuffled.perplexity


def test_sample_baseline_matches_sql_and_model_outperforms_it_on_held_out_texts(
    spark, sample
):
    rows = language_model_scores(spark, sample).collect()
    connection = corpora.connect_duckdb(sample)
    ids = [row.doc_id for row in rows]
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
    connection.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
    expected = connection.sql(STATEMENTS["unigram_baseline"]).fetchall()
    assert_same_rows([row[:6] for row in rows], expected)
    assert (
        statistics.mean(row.score - row.base_score for row in rows if row.held_out) > 0
    )


def test_count_table_supports_non_local_filesystem(tmp_path, monkeypatch):
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        ShardedCountTable, "_file", lambda _, shard: (filesystem, f"{shard}.arrow")
    )
    table = ShardedCountTable("elsewhere", shards=2, width=1)
    for _ in range(2):
        table.write(0, np.array([3, 5], np.uint64), np.array([[1], [70_000]]))
    keys = np.array([5, 4, 2**63, 3, 5], np.uint64)
    with pytest.raises(FileNotFoundError):
        table.look_up(keys)
    table.write(1, np.empty(0, np.uint64), np.empty((0, 1), int))
    assert table.look_up(keys).ravel().tolist() == [70_000, 0, 0, 1, 70_000]


def test_handles_empty_tables(spark):
    model = train_language_model(documents(spark, []))
    assert collect_sorted_rows(score_texts(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert score_texts(documents(spark, []), model).isEmpty()
