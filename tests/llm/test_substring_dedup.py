"""Tests for the FM-index and substring deduplication against brute-force implementations."""

import hashlib
import random

import numpy as np
import pytest

from meterbook.llm import substring_dedup
from meterbook.llm.fm_index import FmIndex
from meterbook.llm.queries import read_table, repeated_passages
from meterbook.llm.substring_dedup import remove_repeated_passages
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_words,
    split_words,
)


def remove_duplicate_substrings(rows: list[tuple], window: int) -> list[tuple]:
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(words[start : start + window])), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + window))
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results.append((doc_id, len(words), len(removed), deduped_text))
    return results


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefg"])
def test_matching_statistics_return_longest_matches_in_earlier_documents(letters):
    rng = random.Random(letters)

    def generate_passages(alphabet: str) -> list[tuple[str, int]]:
        texts = (
            "".join(rng.choices(alphabet, k=rng.randint(1, 20))) for _ in range(20)
        )
        return [(text, rng.randrange(6)) for text in texts][: rng.randint(1, 20)]

    def to_arrays(passages: list[tuple[str, int]]) -> list[np.ndarray]:
        texts, doc_ids = zip(*passages)
        symbols = [ord(letter) - ord("a") + 1 for letter in "".join(texts)]
        return list(map(np.array, (symbols, list(map(len, texts)), doc_ids)))

    for _ in range(30):
        indexed, queries, expected = (
            generate_passages(letters),
            generate_passages(letters * 9 + "z"),
            [],
        )
        for text, doc_id in queries:
            earlier = " ".join(
                source for source, source_id in indexed if source_id < doc_id
            )
            for start in range(len(text)):
                expected.append(
                    sum(
                        text[start : end + 1] in earlier
                        for end in range(start, len(text))
                    )
                )
        assert (
            FmIndex(*to_arrays(indexed))
            .matching_statistics(*to_arrays(queries))
            .tolist()
            == expected
        )


@pytest.mark.parametrize(
    ("window", "crowded"), [(1, 2000), (9, 3), (50, 3), (50, 2000)]
)
def test_deduplicates_across_many_shards(spark, monkeypatch, window, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED_ANCHOR", crowded)
    monkeypatch.setattr(substring_dedup, "PASSAGES_PER_SHARD", 10_000 // window)
    rng = random.Random(window)
    boilerplate = generate_words(rng, 70)
    phrase = generate_words(rng, 60)
    texts = [generate_words(rng, 200) for _ in range(5)] + [
        phrase + phrase,
        ["la"] * 500,
        ["la"] * 90,
    ]
    for _ in range(60):
        source = rng.choice(texts[:5])
        excerpt = source[rng.randrange(100) :][: rng.choice([window - 1, window, 90])]
        texts.append(
            rng.sample(source, 9)
            + rng.choice([excerpt, boilerplate, edited(rng, source, 3)])
        )
    texts = [
        rng.choice([" ", "\t\n"]).join(words) for words in texts + texts[-9:]
    ] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += rows[:9]
    result_df = remove_repeated_passages(documents(spark, rows), window)
    assert_same_rows(
        collect_sorted_rows(result_df.drop("removed_spans")),
        remove_duplicate_substrings(rows, window),
    )


def test_reports_spans_in_long_text_and_ignores_null_ids(spark):
    words = generate_words(random.Random(1), 100_000)
    suffix = " ".join(words[-60:])
    rows = [
        (1, suffix),
        (2, " ".join(words)),
        (None, suffix),
        (None, " ".join(words[:60])),
    ]
    result_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "removed_spans"
    )
    assert collect_sorted_rows(result_df) == [
        (1, []),
        (2, [(99_940, 100_000)]),
        (None, []),
        (None, []),
    ]


def test_matches_reference_on_sample_data(spark, sample):
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    expected = [
        (*fields, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *fields, deduped_text in remove_duplicate_substrings(rows, 50)
    ]
    assert_same_rows(
        collect_sorted_rows(repeated_passages(spark, sample).drop("removed_spans")),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
