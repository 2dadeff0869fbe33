"""Detect benchmark contamination in documents with SimHash, using only DataFrame functions.

A window's fingerprint is the bitwise majority of its word hashes, so editing a few words flips
only a few bits. Windows have 2^k - 1 words, and each item is indexed by all its windows of 7 or
more words. Every document window of these sizes is fingerprinted and looked up in a multi-index
(Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).

No Hamming radius guarantees full recall, since a few scattered edits can change every window of a
copy. Each item's rarest shingles are therefore indexed too, enough that any similar span must
contain one (the prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins",
2006).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.llm.steps import BROADCAST_ROWS, Step, save
from meterbook.llm.text import positions, words
from meterbook.operators.joins import attach, prefilter_by_bloom_filter

WINDOW_SIZES = (1, 3, 7, 15, 31)

# Smaller windows match by chance, so they are used only for items shorter than this.
_MIN_SELECTIVE_WINDOW_SIZE = 7
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for candidate generation and match verification."""

    # A window is a candidate if its 64-bit fingerprint is within Hamming distance `radius` of an
    # item window's. At least one of the `blocks` then differs by at most radius // blocks bits,
    # so each block is looked up with every combination of up to that many bit flips.
    radius: int = 5
    blocks: int = 3
    shingle_words: int = 3
    min_similarity: float = 0.5

    def __post_init__(self) -> None:
        if not 2 <= self.blocks <= 64 or self.radius < 0:
            raise ValueError(
                "a search needs 2 to 64 blocks and a radius that is not negative"
            )

    def keys(
        self, fingerprint: Column, size: Column, max_flips: int = 0
    ) -> list[Column]:
        """Return index keys for each fingerprint block, with up to `max_flips` bits flipped."""
        keys = []
        bounds = [64 * block // self.blocks for block in range(self.blocks + 1)]
        for block, (low, high) in enumerate(pairwise(bounds)):
            bits = F.shiftrightunsigned(fingerprint, low).bitwiseAND(
                (1 << high - low) - 1
            )
            key = F.shiftleft(size.cast("bigint") * 64 + block, 32).bitwiseOR(bits)
            keys += [
                key.bitwiseXOR(mask) for mask in _bit_flip_masks(high - low, max_flips)
            ]
        return keys

    def each_change(self, rows: DataFrame) -> DataFrame:
        """Explode each row into all variants of its `key` within radius // blocks bit flips."""
        masks = _bit_flip_masks(math.ceil(64 / self.blocks), self.radius // self.blocks)
        with_masks = rows.withColumn("mask", F.explode(F.lit(masks)))
        return with_masks.withColumn("key", F.expr("key ^ mask")).drop("mask")


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs where the document contains all or most of the item.

    Texts are lowercased and tokenized into runs of letters and digits. Shingles are weighted by
    inverse item frequency, so a shared question template contributes little. `similarity` is the
    exact fraction of an item's weight found in a single document span of up to 1.5 times the item's
    length. Every pair that reaches `min_similarity` is returned. `first_word` is the zero-based
    start of the best match, with ties going to the earliest.

    `documents` has `doc_id` and `text`, and `benchmark` has `item_id` and `text`. Texts that are
    null or have no words never match, and an empty input yields no pairs. Texts are never
    truncated. Rows with the same id, including null, are reported as one.
    """
    item_key = F.xxhash64("item_id", "text").alias("item")
    items = benchmark.select(
        item_key, "item_id", _tokenize("text").alias("words")
    ).distinct()
    items = save(
        items.withColumn("item_words", F.size("words")).filter("item_words > 0")
    )
    docs = documents.select("doc_id", _tokenize("text").alias("words"))
    weights = _compute_shingle_weights(items, config)
    simhash_candidates = _find_simhash_candidates(docs, items.rows, config)
    shingle_candidates = _find_rare_shingle_candidates(docs, weights, config)
    spans = _compute_similarities(
        simhash_candidates.union(shingle_candidates).distinct(), weights, config
    )
    best = F.min(F.struct(-F.col("similarity"), "first_word"))
    return (
        spans.filter(F.col("similarity") >= config.min_similarity)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("similarity").alias("similarity"),
            best["first_word"].alias("first_word"),
        )
    )


def compute_window_fingerprints(texts: DataFrame, max_size: int) -> DataFrame:
    """Return one row per `start` position in `words`, with the fingerprints of its windows.

    The fingerprint columns are `simhash_1`, `simhash_3` and so on, up to `max_size`. They are
    invalid for windows that extend past `n_words`. All input columns are preserved. The hashes of
    a window's first words are rotated by position, so that a repeated common word cannot dominate
    a small window.

    Votes for all 64 bits are counted in parallel with bit-sliced adders: plane i holds bit i of
    each count. Adding the counts of two adjacent windows and one extra word gives the counts for
    the next size. With 2^k - 1 votes, the most significant plane is the majority.
    """
    input_cols, vote_exprs = texts.columns, []
    for pos in range(max_size):
        shift = 9 * pos if pos < _MIN_SELECTIVE_WINDOW_SIZE else 0
        rotated = f"shiftleft(hash{pos}, {shift}) | shiftrightunsigned(hash{pos}, {64 - shift})"
        vote_exprs.append(f"{rotated if shift else f'hash{pos}'} AS plane0_1_{pos}")
    hash_exprs = (
        f"coalesce(get(hashes, start + {pos}), 0L) AS hash{pos}"
        for pos in range(max_size)
    )
    df = (
        texts.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("start", F.explode(positions(F.size("hashes"))))
        .selectExpr(*input_cols, "start", "array_size(hashes) AS n_words", *hash_exprs)
        .selectExpr(*input_cols, "start", "n_words", *vote_exprs)
    )
    sizes = [size for size in WINDOW_SIZES if size <= max_size]
    for n_planes, (half, size) in enumerate(pairwise(sizes), 1):
        carries = {
            pos: f"plane0_1_{pos + half}" for pos in range(0, max_size, size + 1)
        }
        for plane in range(n_planes):
            adder_exprs = []
            for pos, carry in carries.items():
                left = f"plane{plane}_{half}_{pos}"
                right = f"plane{plane}_{half}_{pos + half + 1}"
                prefix = "plane" if plane + 1 == n_planes else "carry"
                carries[pos] = f"{prefix}{plane + 1}_{size}_{pos}"
                adder_exprs.append(
                    f"{left} ^ {right} ^ {carry} AS plane{plane}_{size}_{pos}"
                )
                carry_out = f"({left} & {right}) | ({carry} & ({left} | {right}))"
                adder_exprs.append(f"{carry_out} AS {carries[pos]}")
            df = df.selectExpr("*", *adder_exprs)
    simhash_exprs = (
        f"plane{top}_{size}_0 AS simhash_{size}" for top, size in enumerate(sizes)
    )
    return df.selectExpr(*input_cols, "start", "n_words", *simhash_exprs)


def _bit_flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all `width`-bit masks with at most `max_flips` bits set."""
    bits = [1 << bit for bit in range(width)]
    return [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]


def _tokenize(text: str) -> Column:
    return words(F.lower(text), _TOKEN_PATTERN)


def _fingerprint_of_size(sizes: Sequence[int]) -> Column:
    return F.coalesce(
        *(F.when(F.col("size") == size, F.col(f"simhash_{size}")) for size in sizes)
    )


def _build_index(items: DataFrame, config: SearchConfig) -> Step:
    """Build the multi-index of item windows at every start position and selective window size.

    Items too short for a selective window use the largest size that fits.
    """
    size = F.col("size")
    start = F.col("start")
    length = F.col("item_words")
    is_largest = length <= 2 * size
    windows = (
        compute_window_fingerprints(
            items.select("item", "item_words", "words"), WINDOW_SIZES[-1]
        )
        .withColumn("size", F.explode(F.lit(list(WINDOW_SIZES))))
        .filter(
            (start + size <= length)
            & (is_largest | (size >= _MIN_SELECTIVE_WINDOW_SIZE))
        )
        .withColumn("simhash", _fingerprint_of_size(WINDOW_SIZES))
        .select("item", length, size, start.alias("offset"), "simhash")
    )
    keys = config.keys(F.col("simhash"), size)
    return save(
        windows.withColumn("key", F.explode(F.array(*keys))), sizes=F.collect_set(size)
    )


def _find_simhash_candidates(
    docs: DataFrame, items: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return the region around each window within the Hamming radius of an item window.

    Indexing every bit-flip variant of every block would make the broadcast over twenty times
    larger. Instead, the variants only populate a Bloom filter, and the few probes that pass it are
    then expanded into their own variants.
    """
    index = _build_index(items, config)
    sizes = sorted(index.figures["sizes"]) or [1]
    keys = [
        key
        for size in sizes
        for key in config.keys(F.col(f"simhash_{size}"), F.lit(size))
    ]
    probes = compute_window_fingerprints(docs, sizes[-1]).withColumn(
        "key", F.explode(F.array(*keys))
    )
    hash_cols = {"key_hash": F.xxhash64("key")}
    key_variants = config.each_change(index.rows).withColumns(hash_cols)
    probes = config.each_change(
        prefilter_by_bloom_filter(
            probes.withColumns(hash_cols), key_variants, "key_hash"
        )
    )
    distance = F.bit_count(F.col("simhash").bitwiseXOR(_fingerprint_of_size(sizes)))
    is_candidate = (distance <= config.radius) & F.expr("start + size <= n_words")
    return _extract_candidate_regions(_probe_index(probes, index).filter(is_candidate))


def _find_rare_shingle_candidates(
    docs: DataFrame, weights: Step, config: SearchConfig
) -> DataFrame:
    """Return the region around each occurrence of an item's rarest shingles (prefix filtering).

    The remaining shingles cannot reach `min_similarity` on their own. Any shingle order finds the
    same pairs. Ties favor longer shingles, which occur in fewer documents.
    """
    window = Window.partitionBy("item").orderBy(
        "weight", F.length("shingle"), "shingle"
    )
    is_rare = (
        F.sum("weight").over(window) / F.col("item_weight") >= config.min_similarity
    )
    rare_shingles = weights.rows.withColumn("is_rare", is_rare).filter("is_rare")
    rare_shingles = rare_shingles.select(
        "item", "item_words", "offset", F.xxhash64("shingle").alias("key")
    )
    index = save(rare_shingles, widths=F.collect_set(_shingle_width(config)))
    widths = sorted(index.figures["widths"]) or [1]
    keys = [F.xxhash64(_shingle(F.col("start"), F.lit(width))) for width in widths]
    starts = docs.withColumn("start", F.explode(positions(F.size("words"))))
    return _extract_candidate_regions(
        _probe_index(starts.withColumn("key", F.explode(F.array(*keys))), index)
    )


def _probe_index(probes: DataFrame, index: Step) -> DataFrame:
    """Join the probes to the index on `key`.

    Every word produces probes, so the index is broadcast to avoid shuffling them. An index too
    large to broadcast is split into chunks, each of which takes its own pass over the documents.
    """
    n_chunks = max(math.ceil(index.count / BROADCAST_ROWS), 1)
    chunk = F.pmod(F.xxhash64("item", "offset"), F.lit(n_chunks))
    hits = (
        probes.join(F.broadcast(index.rows.filter(chunk == n)), "key")
        for n in range(n_chunks)
    )
    return reduce(DataFrame.union, hits)


def _extract_candidate_regions(hits: DataFrame) -> DataFrame:
    """Slice `words` to the region covering every span that could contain the hit at `start`.

    Each region begins at word position `first`. Regions are aligned by the hit's `offset` in the
    item, so hits from the same copy share a region.
    """
    start = F.col("start") - F.col("offset")
    first = F.greatest(start - _span_length(), F.lit(0))
    stop = start + F.col("item_words") + _span_length()
    region_cols = [
        first.alias("first"),
        F.slice("words", first + 1, stop - first).alias("words"),
    ]
    return hits.select("doc_id", "item", "item_words", *region_cols)


def _span_length() -> Column:
    """Return the span length in words: the item length plus two margins for inserted words."""
    return F.col("item_words") + 2 * (F.col("item_words") / 4).cast("int")


def _compute_similarities(
    regions: DataFrame, weights: Step, config: SearchConfig
) -> DataFrame:
    """Compute the exact `similarity` of each span that starts with a match, at `first_word`.

    The span slides backwards over its region, keeping a running sum. A matching shingle's weight is
    added when it enters the span, and subtracted when it leaves or the same shingle enters again.
    """
    region_keys = ["doc_id", "item", "wording", "first"]
    pos = F.col("at")
    weight = F.col("weight")
    shingles = regions.withColumn("wording", F.xxhash64("words"))
    shingles = shingles.select(*region_keys, _explode_shingles(config))
    prev_pos = F.lag(pos).over(Window.partitionBy(*region_keys, "shingle").orderBy(pos))
    exit_event = F.struct(F.col("out").alias("at"), (-weight).alias("weight"))
    running_weight = F.sum(weight).over(
        Window.partitionBy(*region_keys).orderBy(pos.desc())
    )
    return (
        shingles.join(weights.lookup, ["item", "shingle"])
        .withColumn(
            "out",
            F.greatest(prev_pos, pos + _shingle_width(config) - _span_length() - 1),
        )
        .select(
            *region_keys,
            "item_id",
            "item_weight",
            F.inline(F.array(F.struct(pos, weight), exit_event)),
        )
        .withColumn("similarity", running_weight / F.col("item_weight"))
        .filter(weight > 0)
        .withColumn("first_word", (F.col("first") + pos).cast("bigint"))
    )


def _shingle_width(config: SearchConfig) -> Column:
    return F.least(F.lit(config.shingle_words), "item_words")


def _shingle(pos: Column, width: Column) -> Column:
    return F.concat_ws(" ", F.slice("words", pos + 1, width))


def _explode_shingles(config: SearchConfig) -> Column:
    """Explode `words` into each `shingle` and its position `at`, capping width at item length."""
    starts = positions(F.size("words") - _shingle_width(config) + 1)
    shingles = F.transform(starts, lambda pos: _shingle(pos, _shingle_width(config)))
    return F.posexplode(shingles).alias("at", "shingle")


def _compute_shingle_weights(items: Step, config: SearchConfig) -> Step:
    """Compute each shingle's `weight` (inverse item frequency) and each item's total weight.

    Weights are scaled by 1000 and rounded to integers, so sums do not depend on addition order.
    """
    item_cols = ["item", "item_id", "item_words"]
    shingles = items.rows.select(*item_cols, _explode_shingles(config))
    shingles = shingles.groupBy(*item_cols, "shingle").agg(F.min("at").alias("offset"))
    weight = (
        F.round(1000 * F.log1p(items.count / F.count("*")))
        .cast("bigint")
        .alias("weight")
    )
    weighted = attach(
        shingles, shingles.groupBy("shingle").agg(weight), ["shingle"], "inner"
    )
    return save(
        weighted.withColumn(
            "item_weight", F.expr("sum(weight) OVER (PARTITION BY item)")
        )
    )
