"""Near-duplicate document detection using circulant MinHash.

Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022), show that two
permutations can replace one permutation per signature value. The first randomizes a set's positions
in the universe. Successive circular shifts of the second produce all the signature values.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.batches import Columns, map_text_batches
from meterbook.llm.linking import SetSource, link_similar
from meterbook.llm.steps import final_step, save, write
from meterbook.llm.tokens import (
    ASCII_LOWER,
    Words,
    extend,
    offsets,
    run_starts,
    window_hashes,
)
from meterbook.llm.union_find import find
from meterbook.operators.joins import attach

# Shingle collisions in this universe can only add candidate pairs, never false links.
_UNIVERSE_SIZE = 1 << 20
# Number of shingles processed at a time when computing a long text's signature.
_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    A pair with Jaccard similarity J shares no band with probability about (1 - J^band_size)^bands.
    With the defaults, that is 3 in a million at 0.8, and 7 in a billion at 0.85.
    """

    shingle_words: int = 5
    min_jaccard_percent: int = 80
    bands: int = 32
    band_size: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = Words.of(texts, ASCII_LOWER)
        width = self.shingle_words
        hashes = words.hashes()
        shingles, sets = window_hashes(hashes, width), []
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count < width:
                sets.append(window_hashes(hashes[start : start + count], count))
            else:
                sorted_shingles = np.sort(shingles[start : start + count - width + 1])
                sets.append(sorted_shingles[run_starts(sorted_shingles)])
        return sets

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: the minimum permuted shingle for each circular shift."""
        permutation, shifts = self._permutations
        indices = permutation[shingles % np.uint64(_UNIVERSE_SIZE)]
        minima = np.full(shifts.shape[1], _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(indices), _BLOCK_SIZE):
            np.minimum(
                minima,
                shifts[indices[start : start + _BLOCK_SIZE]].min(axis=0),
                out=minima,
            )
        return minima

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's LSH bucket keys by hashing each signature band with its index."""
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        keys = np.arange(self.bands, dtype=np.uint64)
        for values in np.moveaxis(
            signatures.reshape(-1, self.bands, self.band_size), 2, 0
        ):
            keys = extend(keys, values)
        return keys

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The first permutation, and each index's values under all shifts of the second."""
        rng = np.random.default_rng(self.seed)
        length = self.bands * self.band_size
        first, second = (
            rng.permutation(_UNIVERSE_SIZE).astype(np.int32) for _ in range(2)
        )
        return first, sliding_window_view(
            np.concatenate([second, second[:length]]), length
        )


def near_duplicate_groups(
    documents: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Group documents that are directly or transitively linked by similar shingle sets.

    A shingle is `shingle_words` consecutive words, with ASCII letters lowercased. Shorter texts
    form a single shingle. LSH bands generate candidate pairs, which are verified by the Jaccard
    similarity of the full sets, at any text length. Shingles and sets are keyed by 64-bit hashes.

    `documents` has an integer `doc_id` and `text`. Each row yields `doc_id`, `n_shingles`,
    `component_id` (the minimum id in its group) and `kept` (whether the two ids are equal).
    A null or blank text has no shingles and forms its own group. Duplicate rows get the same
    result. `component_id` is null only if all ids in the group are. Empty input yields no rows.
    """
    return _build_duplicate_groups(
        documents.select(F.col("doc_id").cast("bigint"), "text"), minhash
    ).rows


@final_step
def _build_duplicate_groups(texts: DataFrame, minhash: CirculantMinHash) -> DataFrame:
    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        sets = minhash.shingle_sets(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "node": _fingerprints(sets),
            "bands": _to_list_array(list(minhash.band_keys(sets))),
        }

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        sets = minhash.shingle_sets(batch["text"])
        set_columns = {"found": _fingerprints(sets), "content": _to_list_array(sets)}
        return {
            "node": batch["node"],
            "size": [len(shingles) for shingles in sets],
            **set_columns,
        }

    def fetch_sets(nodes: DataFrame) -> DataFrame:
        representatives = attach(non_blank, nodes, ["node"], "inner").groupBy("node")
        representatives = save(representatives.agg(F.min("doc_id").alias("doc_id")))
        node_texts = attach(texts, representatives.lookup, ["doc_id"], "inner").drop(
            "doc_id"
        )
        set_schema = "node bigint, size int, found bigint, content array<bigint>"
        return (
            map_text_batches(node_texts, compute_shingles, set_schema)
            .filter("found = node")
            .drop("found")
        )

    schema = "doc_id bigint, n_shingles bigint, node bigint, bands array<bigint>"
    signatures = write(map_text_batches(texts, compute_signatures, schema))
    non_blank = signatures.filter("n_shingles > 0")
    blank = signatures.filter("n_shingles = 0")
    entries = non_blank.selectExpr("node", "explode(bands) AS bucket")
    roots = link_similar(
        entries,
        SetSource(fetch_sets, lambda content: content, minhash.min_jaccard_percent),
    )

    with_roots = find(non_blank.drop("bands"), roots)
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return (
        attach(with_roots, component_ids, ["root"], "inner")
        .select("doc_id", "n_shingles", "component_id")
        .union(blank.select("doc_id", "n_shingles", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    """Return one hash per set, so that exact duplicates map to the same node."""
    return np.array([shingles.sum() for shingles in sets], np.uint64).view(np.int64)


def _to_list_array(hashes: list[np.ndarray]) -> pa.ListArray:
    bounds = offsets(np.array([len(row) for row in hashes]))
    return pa.ListArray.from_arrays(
        bounds.astype(np.int32), np.concatenate(hashes).view(np.int64)
    )
