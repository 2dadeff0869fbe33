"""An interpolated modified Kneser-Ney model of word n-grams (Chen and Goodman, 1998).

Each text is tokenized into ASCII-lowercased words plus one end token. Start tokens pad the context
of its first words. Words and n-grams are identified by 64-bit hashes.

Counting takes one shuffle per order, from highest to lowest. Tasks pre-aggregate their n-grams and
send them in compressed blocks partitioned by n-gram hash, so no word or context is a hot key. Each
shard writes its sorted counts and emits the records needed by the next lower order.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.folders import Folder
from meterbook.llm.batches import Columns, broadcast, map_text_batches, split_batches
from meterbook.llm.hash_arrays import ShardedCountTable
from meterbook.llm.steps import save
from meterbook.llm.tokens import (
    ASCII_LOWER,
    Words,
    extend,
    offsets,
    concat_ranges,
    run_starts,
)
from meterbook.scratch import create_scratch_folder

TEXT_BYTES_PER_SHARD = 8 << 20

_CHUNK_BYTES = 4 << 20
_START, _END = np.uint64(1), np.uint64(2)

# The highest order stores only occurrence counts. Lower orders also store the continuation count
# (number of distinct preceding words), which is used for smoothing, and the n-gram's statistics as
# a context: the total count of its successors and how many have a count of 1, 2, and 3 or more.
_OCCURRENCES = 0
_PREDECESSORS = 1
_AS_CONTEXT = slice(2, 6)
_LOWER_WIDTH = 6

# Per-shard statistics of the smoothing counts: how many equal 1, 2, 3 and 4, how many are nonzero,
# and their sum.
_COUNT_STATS = ("ones", "twos", "threes", "fours", "distinct", "total")
_BLOCKS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.binary(), "tallies": pa.list_(pa.int64())}
)
_BLOCKS_DDL = "shard int, block binary, tallies array<bigint>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with a count table and three discounts per order, starting at unigrams."""

    tables: tuple[ShardedCountTable, ...]
    discounts: tuple[tuple[float, float, float], ...]
    empty_context: tuple[int, int, int, int]
    n_tokens: int
    n_distinct_tokens: int


def train_language_model(
    documents: DataFrame, order: int = 2, folder: str | None = None
) -> LanguageModel:
    """Train a model on all n-grams up to `order` in the `text` of `documents`, without pruning.

    Count tables are written to `folder`, which must exist and be shared by all workers. It defaults
    to a new folder under `spark.checkpoint.dir`. The tables take about 12 bytes per distinct
    n-gram, and lookups are fast as long as they fit in a machine's page cache.

    A null text is treated as empty and contributes one end token. Duplicate rows are all counted.
    With empty input, the vocabulary has only the unknown token, with probability 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = documents.sparkSession
    texts = documents.select("text")
    location = Folder(spark, folder or create_scratch_folder(spark, "ngrams")).location
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / TEXT_BYTES_PER_SHARD)
    tables = tuple(
        ShardedCountTable(
            f"{location}/{n}-grams", n_shards, 1 if n == order else _LOWER_WIDTH
        )
        for n in range(1, order + 1)
    )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=_CHUNK_BYTES):
            tokens, positions, _ = _tokenize(batch["text"], order)
            token_cols = [tokens[positions - lag] for lag in reversed(range(order))]
            records = np.column_stack([*token_cols, np.ones(len(positions), np.uint64)])
            yield pa.RecordBatch.from_pylist(
                _build_shard_blocks(records, order, tables[-1]), _BLOCKS_SCHEMA
            )

    blocks = texts.mapInArrow(count_ngrams, _BLOCKS_DDL)
    count_stats = {}
    for n in range(order, 0, -1):
        blocks, count_stats[n] = _write_ngram_table(blocks, tables[:n])
    ones, twos, _, _, distinct, total = count_stats[1]
    return LanguageModel(
        tables,
        discounts=tuple(
            _estimate_discounts(count_stats[n][:4]) for n in range(1, order + 1)
        ),
        empty_context=(total, ones, twos, distinct - ones - twos),
        n_tokens=count_stats[order][-1],
        n_distinct_tokens=distinct,
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the likelihood of each document's full `text` under the model.

    The result has `doc_id`, `n_tokens`, `n_known` (tokens seen in training), the text's
    `log10_probability` and its per-token `perplexity`. `unigram_log10_probability` is a unigram
    baseline with add-one smoothing. All out-of-vocabulary words count as the same unknown token.

    Rows are scored independently, without a shuffle, so duplicate rows and null ids each get a
    result, and empty input yields empty output. A null text is treated as empty.
    """
    load_model = broadcast(documents.sparkSession, model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        local_model = load_model()
        tokens, positions, token_counts = _tokenize(
            batch["text"], len(local_model.tables)
        )
        probability, occurrences = _compute_probabilities(
            local_model, tokens, positions
        )
        unigram_probability = (occurrences + 1) / (
            local_model.n_tokens + local_model.n_distinct_tokens + 1
        )
        starts = offsets(token_counts)[:-1]
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": token_counts,
            "n_known": np.add.reduceat(occurrences > 0, starts, dtype=np.int64),
            "unigram_log10_probability": np.add.reduceat(
                np.log10(unigram_probability), starts
            ),
            "log10_probability": np.add.reduceat(np.log10(probability), starts),
        }

    texts = documents.select("doc_id", "text")
    schema = (
        f"doc_id {texts.dtypes[0][1]}, n_tokens bigint, n_known bigint,"
        " unigram_log10_probability double, log10_probability double"
    )
    scored = map_text_batches(texts, score_batch, schema, size=_CHUNK_BYTES // 2)
    return scored.withColumn(
        "perplexity", F.expr("pow(10, -log10_probability / n_tokens)")
    )


def _tokenize(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return start-padded tokens, plus the positions and per-text counts of non-padding tokens."""
    words = Words.of(texts, ASCII_LOWER)
    bounds = offsets(words.counts + order)
    starts = bounds[:-1] + order - 1
    tokens = np.full(bounds[-1], _START)
    tokens[concat_ranges(starts, words.counts)] = words.hashes()
    tokens[bounds[1:] - 1] = _END
    return tokens, concat_ranges(starts, words.counts + 1), words.counts + 1


def _sum_by_ngram(records: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum records (n tokens followed by counts) by n-gram. Return the sorted keys and records."""
    keys = reduce(extend, records.T[:n])
    sort_indices = np.argsort(keys)
    starts = run_starts(keys[sort_indices])
    summed = records.take(sort_indices[starts], axis=0)
    for column in range(n, records.shape[1]):
        summed[:, column] = np.add.reduceat(records[:, column][sort_indices], starts)
    return keys[sort_indices[starts]], summed


def _build_shard_blocks(
    records: np.ndarray, n: int, table: ShardedCountTable
) -> list[dict]:
    """Sum records by n-gram and serialize them into one compressed block per target shard."""
    keys, summed = _sum_by_ngram(records, n)
    return [
        {"shard": shard, "block": zstandard.compress(summed[key_slice].T.tobytes(), 1)}
        for shard, key_slice in table.split(keys)
    ]


def _write_ngram_table(
    blocks: DataFrame, tables: tuple[ShardedCountTable, ...]
) -> tuple[DataFrame, list[int]]:
    """Write `tables[-1]`. Return the next lower order's blocks and this order's count stats."""
    n, table = len(tables), tables[-1]

    def write_shard(shard: pa.Table) -> pa.Table:
        buffers = (zstandard.decompress(block.as_py()) for block in shard["block"])
        columns = [
            np.frombuffer(buf, np.uint64).reshape(n + table.width, -1)
            for buf in buffers
        ]
        keys, summed = _sum_by_ngram(np.hstack(columns).T, n)
        table.write(shard["shard"][0].as_py(), keys, summed[:, n:])

        observed = summed[summed[:, n + _OCCURRENCES] > 0]
        counts = _smoothing_counts(observed[:, n:])
        count_stats = [
            *(int((counts == k).sum()) for k in range(1, 5)),
            len(counts),
            int(counts.sum()),
        ]
        rows = [{"tallies": count_stats}]
        if n > 1:
            rows += _build_shard_blocks(
                _lower_order_records(observed, n), n - 1, tables[-2]
            )
        return pa.Table.from_pylist(rows, _BLOCKS_SCHEMA)

    # Write a file for empty shards too, so workers can treat a missing file as data loss.
    empty_blocks = blocks.sparkSession.range(0, table.shards, 1, 1).select(
        F.col("id").cast("int").alias("shard"),
        F.lit(zstandard.compress(b"")).alias("block"),
    )
    blocks = blocks.select("shard", "block").union(empty_blocks)
    # An explicit partition count stops Spark from coalescing shards, whose cost it would estimate
    # from byte size alone.
    sharded = blocks.repartition(table.shards, "shard").groupBy("shard")
    metrics = {name: F.sum(F.col("tallies")[i]) for i, name in enumerate(_COUNT_STATS)}
    saved = save(sharded.applyInArrow(write_shard, _BLOCKS_DDL), **metrics)
    return saved.rows.filter("shard IS NOT NULL"), [
        saved.figures[name] or 0 for name in _COUNT_STATS
    ]


def _lower_order_records(ngrams: np.ndarray, n: int) -> np.ndarray:
    """Derive (n - 1)-gram continuation counts and context statistics from distinct n-grams."""
    counts = _smoothing_counts(ngrams[:, n:])
    _, suffixes = _sum_by_ngram(
        np.column_stack([ngrams[:, 1 : n + 1], np.ones_like(counts)]), n - 1
    )
    successor_stats = [counts, counts == 1, counts == 2, counts > 2]
    _, contexts = _sum_by_ngram(
        np.column_stack([ngrams[:, : n - 1], *successor_stats]), n - 1
    )
    return np.vstack(
        [np.pad(suffixes, [(0, 0), (0, 4)]), np.insert(contexts, [n - 1] * 2, 0, 1)]
    )


def _smoothing_counts(stored: np.ndarray) -> np.ndarray:
    return stored[:, _PREDECESSORS if stored.shape[1] == _LOWER_WIDTH else _OCCURRENCES]


def _estimate_discounts(tallies: list[int]) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts for 1 to 4.

    Falls back to half the count when sparse data makes an estimate undefined or non-positive.
    """
    if not all(tallies):
        return 0.5, 1.0, 1.5
    ratio = tallies[0] / (tallies[0] + 2 * tallies[1])
    estimates = {
        k: k - (k + 1) * ratio * tallies[k] / tallies[k - 1] for k in (1, 2, 3)
    }
    return tuple(
        estimate if estimate > 0 else k / 2 for k, estimate in estimates.items()
    )


def _compute_probabilities(
    model: LanguageModel, tokens: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the conditional probability and training count of the token at each position."""
    probability = np.full(len(positions), 1 / (model.n_distinct_tokens + 1))
    context, keys, occurrences = np.array([model.empty_context], float), tokens, None
    for table, discounts in zip(model.tables, model.discounts):
        stored = table.look_up(keys)
        if occurrences is None:
            occurrences = stored[positions, _OCCURRENCES]
        counts = _smoothing_counts(stored)[positions]
        total = context[:, 0]
        discounted = (
            counts - np.array([0, *discounts])[np.minimum(counts, 3).astype(int)]
        )
        backoff_mass = sum(
            context[:, k] * discount for k, discount in enumerate(discounts, 1)
        )
        np.divide(
            discounted + backoff_mass * probability,
            total,
            out=probability,
            where=total > 0,
        )
        if table.width == _LOWER_WIDTH:
            context, keys = stored[positions - 1, _AS_CONTEXT], extend(
                np.roll(keys, 1), tokens
            )
    return probability, occurrences
