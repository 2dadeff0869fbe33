"""Cross-document substring deduplication, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so data is sharded by content.
A window's anchor (minimizer) is the minimum hash of its word n-grams, and a passage is a run of
consecutive windows with the same anchor. Identical windows have identical anchors, so partitioning
passages by anchor sends every duplicate to the index that contains its source.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.batches import Columns, map_text_batches
from meterbook.llm.fm_index import FmIndex
from meterbook.llm.steps import Step, final_step, save, write
from meterbook.llm.text import words
from meterbook.llm.tokens import (
    Words,
    offsets,
    concat_ranges,
    run_starts,
    window_hashes,
)
from meterbook.operators.joins import attach

PASSAGES_PER_SHARD = 20_000

# An anchor with more distinct passages than this is a hot key that would skew its shard. Its
# windows are instead partitioned individually, each by its own hash.
CROWDED_ANCHOR = 2_000

_DOCUMENT_KEY = ["doc_id", "text_key"]
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them, and always against the
    original input texts. Passages repeated only within a single document are kept.

    `documents` has an integer `doc_id` and `text`. Returns one row per input row with `doc_id`,
    `n_words`, `n_removed`, `removed_spans` (zero-based word ranges [`start`, `stop`)) and `text`
    (the remaining words joined by single spaces). Null text is treated as empty, and long texts are
    never truncated. Rows that share an id are not deduplicated against each other, and rows with a
    null id are excluded from matching. Empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text"
    )
    spans = _find_spans_to_remove(texts.filter("doc_id IS NOT NULL"), window).rows
    texts_with_spans = attach(texts, spans, _DOCUMENT_KEY).drop("text_key")
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, removed_spans {_SPANS_TYPE}, text string"
    return map_text_batches(texts_with_spans, _remove_spans, schema)


@final_step
def _find_spans_to_remove(texts: DataFrame, window: int) -> DataFrame:
    candidates = write(
        _filter_by_shared_anchors(write(_build_anchored_passages(texts, window)))
    )
    return _find_repeated_spans(
        save(_extract_passages(texts.join(candidates, _DOCUMENT_KEY), window)), window
    )


def _build_anchored_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return each passage's `anchor`, `start` word, number of `windows` and content hash."""
    ngram_size = math.ceil(window / 4)
    ngrams_per_window = window - ngram_size + 1

    def locate_passages(piece: pa.RecordBatch) -> Columns:
        tokens = Words.of(piece["text"])
        hashes = tokens.hashes()
        min_hashes = window_hashes(hashes, ngram_size)
        covered = 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step

        counts = np.maximum(tokens.counts - window + 1, 0)
        starts, rows = concat_ranges(tokens.bounds[:-1], counts), np.repeat(
            np.arange(len(piece)), counts
        )
        runs = run_starts(rows, min_hashes[starts])
        # Repetitive text can keep one anchor indefinitely, so split long runs into bounded chunks.
        n_chunks = -(-np.diff(runs, append=len(starts)) // ngrams_per_window)
        chunk_starts = np.repeat(runs, n_chunks) + ngrams_per_window * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        n_windows, rows, starts = (
            np.diff(chunk_starts, append=len(starts)),
            rows[chunk_starts],
            starts[chunk_starts],
        )
        prefix_sums = np.cumsum(hashes)
        content_hashes = (
            prefix_sums[starts + n_windows + window - 2]
            - prefix_sums[starts]
            + hashes[starts]
        )
        return {
            **{name: piece[name].take(rows) for name in _DOCUMENT_KEY},
            "anchor": min_hashes[starts].view(np.int64),
            "start": starts - tokens.bounds[rows],
            "windows": n_windows,
            "wording": content_hashes.astype(np.int32),
        }

    schema = "doc_id bigint, text_key bigint, anchor bigint, start int, windows int, wording int"
    return map_text_batches(texts, locate_passages, schema)


def _filter_by_shared_anchors(passages: DataFrame) -> DataFrame:
    """Collect each document's match candidates: `passages` whose anchor is in another document."""
    anchor_stats = passages.groupBy("anchor").agg(
        F.min("doc_id").alias("earliest"),
        F.max("doc_id").alias("latest"),
        (F.approx_count_distinct("wording", 0.3) > CROWDED_ANCHOR).alias("crowded"),
    )
    candidates = attach(
        passages, anchor_stats.filter("earliest < latest"), ["anchor"], "inner"
    )
    passage = F.expr(
        "struct(anchor, start, windows, crowded,"
        " doc_id > earliest AS may_repeat, doc_id < latest AS may_be_source)"
    )
    return candidates.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(passage).alias("passages")
    )


def _extract_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per `passage` (space-joined words) with its shard key, `route`."""
    is_hot_anchor = F.col("crowded")
    start = F.col("start")
    n_windows = F.col("windows")
    starts = F.sequence(
        start, start + F.when(is_hot_anchor, n_windows - 1).otherwise(0)
    )
    length = window + F.when(is_hot_anchor, 0).otherwise(n_windows - 1)
    return (
        texts.select(*_DOCUMENT_KEY, words("text").alias("words"), "passages")
        .select(*_DOCUMENT_KEY, "words", F.inline("passages"))
        .withColumn("start", F.explode(starts))
        .withColumn("passage", F.concat_ws(" ", F.slice("words", start + 1, length)))
        .withColumn("passage_key", F.xxhash64("passage"))
        .withColumn(
            "route",
            F.when(is_hot_anchor, F.col("passage_key")).otherwise(F.col("anchor")),
        )
        .drop("words", "anchor", "windows", "crowded")
    )


def _find_repeated_spans(passages: Step, window: int) -> DataFrame:
    """Return each document's word `spans` that also occur in an earlier document.

    Identical passages are deduplicated to a single row before they are sent to their shard.
    """
    n_shards = max(math.ceil(passages.count / PASSAGES_PER_SHARD), 1)
    deduplicated = passages.rows.groupBy("route", "passage_key", "passage").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        F.bool_and("may_repeat").alias("may_repeat"),
        F.bool_or("may_be_source").alias("may_be_source"),
    )
    sharded = deduplicated.withColumn(
        "shard", F.pmod(F.xxhash64("route"), F.lit(n_shards))
    )
    # An explicit partition count stops AQE from coalescing by byte size, a poor proxy for cost.
    matches = (
        sharded.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, window),
            "route bigint, passage_key bigint, first_id bigint, in_first boolean, skip int, length int",
        )
    )
    matched_passages = passages.rows.join(matches, ["route", "passage_key"])
    span = F.expr("struct(start + skip AS start, start + skip + length AS stop)")
    matched_passages = matched_passages.filter(
        "in_first = (doc_id = first_id)"
    ).groupBy(*_DOCUMENT_KEY)
    return matched_passages.agg(F.sort_array(F.collect_set(span)).alias("spans"))


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index and query a shard's passages, returning matches of at least `window` words.

    Each passage is queried once for its first occurrence and once for all later occurrences.
    """
    tokens = pc.split_pattern(shard["passage"].combine_chunks(), " ")
    symbols = tokens.flatten().dictionary_encode().indices.to_numpy() + 1
    lengths = tokens.value_lengths().to_numpy()
    doc_ids = np.stack([shard["first_id"].to_numpy(), shard["last_id"].to_numpy()])
    first_rank, last_rank = np.unique(doc_ids, return_inverse=True)[1].reshape(
        doc_ids.shape
    )

    def get_sequences(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            symbols[concat_ranges(offsets(lengths)[rows], lengths[rows])],
            lengths[rows],
        )

    source_rows = np.flatnonzero(shard["may_be_source"].to_numpy())
    first_copies = np.flatnonzero(shard["may_repeat"].to_numpy())
    later_copies = np.flatnonzero(last_rank > first_rank)
    query_rows = np.concatenate([first_copies, later_copies])
    match_lengths = np.zeros(0, np.int32)
    if len(source_rows):
        index = FmIndex(*get_sequences(source_rows), first_rank[source_rows])
        query_ranks = np.concatenate(
            [first_rank[first_copies], last_rank[later_copies]]
        )
        match_lengths = index.matching_statistics(
            *get_sequences(query_rows), query_ranks
        )

    # Skip a match that is one word shorter than the previous one: it is just a suffix of it.
    starts = np.flatnonzero(
        (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
    )
    query_offsets = offsets(lengths[query_rows])
    query_indices = np.searchsorted(query_offsets, starts, "right") - 1
    return (
        shard.select(["route", "passage_key", "first_id"])
        .take(query_rows[query_indices])
        .append_column("in_first", pa.array(query_indices < len(first_copies)))
        .append_column(
            "skip", pa.array(starts - query_offsets[query_indices], pa.int32())
        )
        .append_column("length", pa.array(match_lengths[starts]))
    )


def _remove_spans(piece: pa.RecordBatch) -> Columns:
    """Merge each text's sorted, possibly overlapping `spans` and remove the words they cover."""
    columns = {"n_words": [], "n_removed": [], "removed_spans": [], "text": []}
    texts = piece["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    for text, spans in zip(texts, piece["spans"].to_pylist()):
        merged = []
        for span in spans or ():
            if merged and span["start"] <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
            else:
                merged.append(span)
        tokens = text.split()
        columns["n_words"].append(len(tokens))
        for span in reversed(merged):
            del tokens[span["start"] : span["stop"]]
        columns["n_removed"].append(columns["n_words"][-1] - len(tokens))
        columns["removed_spans"].append(merged)
        columns["text"].append(b" ".join(tokens))
    return {"doc_id": piece["doc_id"], **columns}
