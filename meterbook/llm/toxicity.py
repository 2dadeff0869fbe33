"""Detect toxic passages as maximal scoring segments of per-word log-odds.

A word's score is its log-odds of occurring in toxic versus clean text; ordinary words score
slightly below 0. All maximal scoring segments are found in a single pass (Ruzzo and Tompa, 1999).
In clean text of n words, about K n exp(-lambda S) segments score at least S (Karlin and Altschul,
1990), so the top score follows an extreme value distribution. This converts scores to surprise
(negative log E-value), which normalizes for text length so that long clean texts do not accumulate
evidence by chance.
"""

import math
import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.llm.batches import Columns, broadcast, map_text_batches
from meterbook.llm.steps import save, write
from meterbook.llm.text import total
from meterbook.llm.tokens import Words, extend, mix64
from meterbook.operators.joins import attach

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_SEGMENTS_TYPE = "array<struct<start: bigint, stop: bigint, log_odds: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. `max_examples` and `max_terms` limit the size of broadcasts."""

    # Maximum number of labelled documents to train on, sampled by a hash of their id.
    max_examples: int = 500_000
    # Maximum number of words and stems in the lexicon, ranked by significance.
    max_terms: int = 200_000
    # Pseudo-counts of the Dirichlet prior that smooths a word towards its stem, and a stem towards
    # the corpus. A word's stem is its first `stem_bytes` bytes.
    prior_weight: float = 2.0
    stem_bytes: int = 5


@dataclass(frozen=True)
class Lexicon:
    """The `log_odds` of hashed words and stems, with `other` for out-of-vocabulary words."""

    terms: np.ndarray
    log_odds: np.ndarray
    other: float
    stem_bytes: int

    def scores(self, words: Words) -> np.ndarray:
        """Look up each word's log-odds, falling back to its stem and then to `other`."""
        scores = np.full(len(words.starts), self.other)
        for hashes in (_hash_stems(words, self.stem_bytes), words.hashes()):
            indices = pc.index_in(hashes, pa.array(self.terms)).fill_null(-1).to_numpy()
            scores[indices >= 0] = self.log_odds[indices[indices >= 0]]
        return scores


@dataclass(frozen=True)
class CleanSegmentStats:
    """The `rate` of segments per word of clean text, and the exponential `decay` of scores."""

    rate: float
    decay: float

    def surprise(self, segment: Column) -> Column:
        """Return the segment's negative log E-value for a clean text of `n_words` words."""
        return self.decay * segment["log_odds"] - F.log(self.rate * F.col("n_words"))

    def evidence(self) -> Column:
        """Return log1p of the sum of positive surprise values across `segments`."""
        surprises = F.transform(
            "segments", lambda x: F.greatest(self.surprise(x), F.lit(0.0))
        )
        return F.log1p(total(surprises, "double"))


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by `fit_toxicity`. `intercept` and `slope` map evidence to toxicity log-odds."""

    lexicon: Lexicon
    clean: CleanSegmentStats
    intercept: float
    slope: float


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the `text` of the `documents` whose `doc_id` has a `toxic` label of 0 or 1.

    Null labels, null ids and labels without a document are ignored. If an id has several labels,
    the maximum is used. With no labels or only one class, the lexicon is empty and every text gets
    the same score, which is below 0.5 if there are no toxic labels.
    """
    valid_labels = labels.filter("toxic IS NOT NULL").select("doc_id", "toxic")
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic").cast("int") > 0).alias("toxic")
    )
    sampled_labels = write(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(config.max_examples)
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = examples.select("toxic", "text")

    lexicon = _fit_lexicon(examples, config)
    is_clean = ~F.col("toxic")
    segmented = save(
        _with_segments(examples, "toxic", lexicon),
        words=F.sum(F.when(is_clean, F.col("n_words"))),
        segments=F.sum(F.when(is_clean, F.size("segments"))),
        log_odds=F.sum(F.when(is_clean, total(F.col("segments.log_odds"), "double"))),
    )
    n_words, n_segments, total_log_odds = (
        1 + (segmented.figures[name] or 0) for name in ("words", "segments", "log_odds")
    )
    clean_stats = CleanSegmentStats(
        rate=n_segments / n_words, decay=round(n_segments / total_log_odds, 9)
    )
    histogram = (
        segmented.rows.groupBy(F.round(clean_stats.evidence(), 2), "toxic")
        .count()
        .collect()
    )
    evidence, targets, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    return ToxicityModel(lexicon, clean_stats, *_fit_sigmoid(evidence, targets, counts))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Score the full `text` of each document and locate its toxic passages.

    Returns `doc_id`, `score` (the probability that the text is toxic), `predicted` (1 if `score` is
    at least 0.5, else 0) and the `passages` whose length-adjusted `p_value` is below
    `significance`. Each passage has its `log_odds` and a code point range [`start`, `stop`).

    Rows are scored independently from their text, without a shuffle, so duplicate rows and null ids
    are preserved. Null or empty text gets the same score as any other text with no evidence.
    """

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", -F.expm1(-F.exp(-model.clean.surprise(segment)))
        )

    passages = F.transform("segments", with_p_value)
    score = 1 / (1 + F.exp(-model.intercept - model.slope * model.clean.evidence()))
    scored = _with_segments(documents, "doc_id", model.lexicon).withColumn(
        "score", score
    )
    return scored.select(
        "doc_id",
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.filter(passages, lambda passage: passage["p_value"] < significance).alias(
            "passages"
        ),
    )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (first index, last index, score) for each maximal scoring segment, in linear time."""
    positive_indices = np.flatnonzero(scores > 0)
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    # Entries: (first, last, start_sum, end_sum, nearest earlier entry with a lower start_sum).
    stack: list[tuple[int, int, float, float, int]] = []
    for last, start_sum, end_sum in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices],
        prefix_sums[positive_indices + 1],
    ):
        first, prev_lower = last, len(stack) - 1
        while True:
            while prev_lower >= 0 and stack[prev_lower][2] >= start_sum:
                prev_lower = stack[prev_lower][4]
            if prev_lower < 0 or stack[prev_lower][3] >= end_sum:
                break
            merge_index = prev_lower
            first, _, start_sum, _, prev_lower = stack[merge_index]
            del stack[merge_index:]
        stack.append((first, last, start_sum, end_sum, prev_lower))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in stack
    ]


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE)


def _hash_stems(words: Words, stem_bytes: int) -> np.ndarray:
    """Hash each word's stem, remixing so it does not collide with an identically spelled word."""
    return mix64(words.hashes(stem_bytes))


def _with_segments(df: DataFrame, key_col: str, lexicon: Lexicon) -> DataFrame:
    """Return each row's `key_col` with the `n_words` and maximal `segments` of its `text`."""
    load_lexicon = broadcast(df.sparkSession, lexicon)

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch["text"])
        scores = load_lexicon().scores(words)
        utf8_continuations = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) >> 6 == 0b10
        )

        def build_segment(
            text_index: int, first: int, last: int, log_odds: float
        ) -> dict:
            byte_offsets = np.array(
                [words.text_starts[text_index], words.starts[first], words.stops[last]]
            )
            text_start, start, stop = (
                byte_offsets - np.searchsorted(utf8_continuations, byte_offsets)
            ).tolist()
            return {
                "start": start - text_start,
                "stop": stop - text_start,
                "log_odds": log_odds,
            }

        segments = [
            [
                build_segment(text_index, start + first, start + last, log_odds)
                for first, last, log_odds in find_maximal_segments(scores[start:stop])
            ]
            for text_index, (start, stop) in enumerate(pairwise(words.bounds.tolist()))
        ]
        return {key_col: batch[key_col], "n_words": words.counts, "segments": segments}

    input_df = df.select(F.col(key_col).alias(key_col), "text")
    schema = (
        f"{key_col} {input_df.dtypes[0][1]}, n_words bigint, segments {_SEGMENTS_TYPE}"
    )
    return map_text_batches(input_df, segment_batch, schema)


def _count_words_by_label(examples: DataFrame, stem_bytes: int) -> DataFrame:
    """Count the occurrences of each (`word`, `stem`) in `toxic` and in `clean` texts.

    Occurrences in toxic texts are deduplicated by context (the previous and next word). Otherwise,
    duplicates of one toxic document would make each of its rare words look toxic.
    """

    def count_words(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch["text"])
        hashes = words.hashes()
        stems = _hash_stems(words, stem_bytes)
        text_indices = words.owners
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        prev_hashes = np.roll(hashes, 1) * (np.diff(text_indices, prepend=-1) == 0)
        next_hashes = np.roll(hashes, -1) * (np.diff(text_indices, append=-1) == 0)
        _, first_indices, counts = np.unique(
            hashes[~is_toxic], return_index=True, return_counts=True
        )
        indices = np.concatenate(
            [np.flatnonzero(~is_toxic)[first_indices], np.flatnonzero(is_toxic)]
        )
        contexts = extend(prev_hashes[indices], next_hashes[indices])
        return {
            "word": hashes[indices].view(np.int64),
            "stem": stems[indices].view(np.int64),
            "context": pa.array(contexts.view(np.int64), mask=~is_toxic[indices]),
            "clean": np.pad(counts, (0, is_toxic.sum())),
        }

    partial_counts = map_text_batches(
        examples, count_words, "word bigint, stem bigint, context bigint, clean bigint"
    )
    return partial_counts.groupBy("word", "stem").agg(
        F.count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")
    )


def _fit_lexicon(examples: DataFrame, config: TrainingConfig) -> Lexicon:
    """Fit log-odds for significantly toxic words and stems, correcting for multiple testing."""
    toxic, clean = F.col("toxic"), F.col("clean")
    counts = save(
        _count_words_by_label(examples, config.stem_bytes),
        toxic=F.sum(toxic),
        clean=F.sum(clean),
        tested=F.count_if(toxic > 1),
    )
    total_toxic = counts.figures["toxic"]
    total_clean = counts.figures["clean"]
    if not total_toxic or not total_clean:
        return Lexicon(np.empty(0, np.uint64), np.empty(0), 0.0, config.stem_bytes)
    base_rate = total_toxic / (total_toxic + total_clean)

    def smooth_toxic_rate(prior: Column) -> Column:
        return (toxic + config.prior_weight * prior) / (
            toxic + clean + config.prior_weight
        )

    def llr_term(count: Column, rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (rate * (toxic + clean)))
        ).otherwise(0.0)

    # Log-likelihood ratio (LLR) against the null hypothesis of equal frequency in both classes.
    llr = F.when(
        toxic > base_rate * (toxic + clean),
        llr_term(toxic, base_rate) + llr_term(clean, 1 - base_rate),
    )
    is_significant = llr >= math.log(20 * (counts.figures["tested"] + 1))
    stems = (
        counts.rows.groupBy("stem")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(is_significant)
        .select(
            "stem",
            smooth_toxic_rate(F.lit(base_rate)).alias("prior"),
            llr.alias("strength"),
        )
    )
    words = attach(counts.rows, stems, ["stem"]).filter(
        is_significant | F.isnotnull("prior")
    )
    toxic_rate = smooth_toxic_rate(F.coalesce("prior", F.lit(base_rate)))
    terms = words.select("word", toxic_rate, F.greatest(llr, "strength"), toxic, clean)
    terms = terms.union(stems.select("*", F.lit(0), F.lit(0)))
    terms = terms.toDF("term", "share", "strength", "toxic", "clean")
    top_terms = (
        terms.orderBy(F.desc("strength"), "term").limit(config.max_terms).toArrow()
    )

    toxic_rates = top_terms["share"].to_numpy()
    log_odds = np.log(toxic_rates / (1 - toxic_rates)) - math.log(
        base_rate / (1 - base_rate)
    )
    oov_toxic_rate = (total_toxic + 1 - top_terms["toxic"].to_numpy().sum()) / (
        total_toxic + 1
    )
    oov_clean_rate = (total_clean + 1 - top_terms["clean"].to_numpy().sum()) / (
        total_clean + 1
    )
    oov_log_odds = min(math.log(oov_toxic_rate / oov_clean_rate), 0.0)
    return Lexicon(
        top_terms["term"].to_numpy().view(np.uint64),
        log_odds,
        oov_log_odds,
        config.stem_bytes,
    )


def _fit_sigmoid(
    evidence: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression to a histogram by Newton's method and return (intercept, slope).

    Weak L2 regularization towards a prior that favours clean text keeps the weights finite when the
    classes are perfectly separable or one is absent.
    """
    features = np.column_stack([np.ones_like(evidence), evidence])
    prior, l2_penalty = np.array([-1, 0]), 0.1
    weights = prior.astype(float)
    for _ in range(100):
        predicted = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (counts * (predicted - targets)) + l2_penalty * (
            weights - prior
        )
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return float(weights[0]), float(weights[1])
