"""Remove exact and near-duplicate lines from a corpus, using only DataFrame functions."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.binding import let
from meterbook.llm.linking import SetSource, link_similar
from meterbook.llm.steps import final_step, save, write
from meterbook.llm.text import ASCII_WHITESPACE, lines, trim_whitespace
from meterbook.llm.union_find import find
from meterbook.operators.joins import attach

# UTF-32 is fixed-width, so a shingle can be sliced at any offset without scanning up to it.
_ENCODING, _CHAR_BYTES = "UTF-32", 4
# Spark binary values are limited to 2^31 bytes.
_LINE_LENGTH_BITS = 29

_DOCUMENT_KEY = ("doc_id", "text_key")


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and MinHash LSH settings for detecting near-duplicate lines.

    A pair with Jaccard similarity J shares no band with probability about (1 - J^band_size)^bands.
    With the defaults, that is 1 in 4,600 at the threshold and 1 in 26 million at 0.9. For lines of
    about 25 characters the bands overlap, raising it to a few in 1,000 at the threshold.
    """

    shingle_chars: int = 8
    min_jaccard_percent: int = 80
    bands: int = 16
    band_size: int = 4


def deduplicate_lines(
    documents: DataFrame, similarity: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Keep one line from each cluster of exact or near duplicates, across and within documents.

    Lines are trimmed, lowercased and compared as sets of character shingles. A line shorter than
    the shingle size is a single shingle. MinHash LSH generates candidate pairs, exact Jaccard
    similarity verifies them, and union-find builds the clusters. Each cluster keeps its first line
    by `doc_id` (nulls first) and position. Lines and shingles are identified by 64-bit hashes.

    `documents` has `doc_id` and `text`. The result preserves every input row and column, drops the
    duplicate lines from `text`, and lists their zero-based positions in `removed_lines`, replacing
    any input column of that name. Blank lines are always kept, so null and empty texts are
    unchanged. Lines are never truncated for comparison. Rows with the same id and text count as one
    document and get the same result. Different texts with the same id are ordered by hash. Empty
    input yields empty output.
    """
    text_key = F.xxhash64("text").alias("text_key")
    removals = _find_lines_to_remove(
        documents.select("doc_id", text_key, "text"), similarity
    ).lookup
    rows = documents.select(F.struct("*").alias("row"), "doc_id", text_key)
    text = F.col("row.text")
    positions = F.coalesce("places", F.array())
    retained_lines = F.filter(
        lines(text), lambda _, pos: ~F.array_contains("places", pos)
    )
    deduped_text = F.when(F.isnull("places"), text).otherwise(
        F.concat_ws("\n", retained_lines)
    )
    columns = [
        (deduped_text if name.lower() == "text" else F.col("row")[name]).alias(name)
        for name in documents.columns
        if name.lower() != "removed_lines"
    ]
    return attach(rows, removals, _DOCUMENT_KEY).select(
        *columns, positions.alias("removed_lines")
    )


@final_step
def _find_lines_to_remove(
    texts: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return the sorted positions (`places`) of the lines to remove from each affected text."""
    all_lines = (
        texts.select(*_DOCUMENT_KEY, F.posexplode(lines("text")).alias("place", "line"))
        .filter(_trim_line(F.col("line")) != "")
        .withColumn("line", _normalize_line(F.col("line")))
        .withColumn("node", F.xxhash64("line"))
    )
    signatures = write(_with_lsh_buckets(all_lines, similarity))

    def hash_shingles(line: Column) -> Column:
        return _shingle_hashes(line, similarity.shingle_chars)

    def fetch_contents(nodes: DataFrame) -> DataFrame:
        contents = _contents(texts, attach(signatures, nodes, ["node"], "inner"))
        return contents.withColumn(
            "size", F.size(F.array_distinct(hash_shingles(F.col("content"))))
        )

    node_buckets = signatures.select("node", F.explode("buckets").alias("bucket"))
    roots = link_similar(
        node_buckets,
        SetSource(fetch_contents, hash_shingles, similarity.min_jaccard_percent),
    )
    return _collect_duplicate_positions(find(signatures, roots))


def _normalize_line(line: Column) -> Column:
    """Trim and lowercase a line for comparison."""
    return F.lower(_trim_line(line))


def _trim_line(line: Column) -> Column:
    """Trim a line, checking its ends first because `trim_whitespace` scans the whole string."""
    padding_checks = [
        check(space)
        for check in (line.startswith, line.endswith)
        for space in ASCII_WHITESPACE
    ]
    return F.when(reduce(or_, padding_checks), trim_whitespace(line)).otherwise(line)


def _contents(texts: DataFrame, requested_lines: DataFrame) -> DataFrame:
    """Fetch the normalized `content` of each requested `node` from its first occurrence."""
    first_occurrences = requested_lines.groupBy("node").agg(
        F.min(F.struct(*_DOCUMENT_KEY, "place")).alias("first")
    )
    by_document = first_occurrences.select("first.*").groupBy(*_DOCUMENT_KEY)
    positions = save(by_document.agg(F.collect_list("place").alias("places")))
    line = _normalize_line(F.get("lines", "place"))
    return (
        attach(texts, positions.lookup, _DOCUMENT_KEY, "inner")
        .select(lines("text").alias("lines"), "places")
        .select("lines", F.explode("places").alias("place"))
        .select(F.xxhash64(line).alias("node"), line.alias("content"))
        .distinct()
    )


def _shingle_hashes(line: Column, n_chars: int) -> Column:
    """Hash every shingle of `n_chars` consecutive characters."""
    return let(
        F.encode(line, _ENCODING),
        lambda utf32: _hash_shingles_at(
            utf32, _shingle_offsets(utf32, n_chars), n_chars
        ),
    )


def _shingle_offsets(encoded: Column, n_chars: int) -> Column:
    """Return the one-based byte offset of each shingle in an encoded line."""
    last_offset = F.greatest(F.length(encoded) - n_chars * _CHAR_BYTES + 1, F.lit(1))
    return F.sequence(F.lit(1), last_offset, F.lit(_CHAR_BYTES))


def _hash_shingles_at(encoded: Column, offsets: Column, n_chars: int) -> Column:
    """Hash the shingle at each of the `offsets`."""
    width = F.lit(n_chars * _CHAR_BYTES)
    return F.transform(
        offsets, lambda offset: F.xxhash64(F.substr(encoded, offset, width))
    )


def _with_lsh_buckets(df: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Replace `line` with an array of LSH `buckets`, far cheaper to store than a row per band."""
    bands = _explode_lsh_bands(df, similarity)
    buckets = [
        F.max(F.when(F.col("band") == n, F.col("bucket")))
        for n in range(similarity.bands)
    ]
    return bands.groupBy(df.drop("line").columns).agg(F.array(buckets).alias("buckets"))


def _explode_lsh_bands(df: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Replace each `line` with one row per LSH `band`, holding that band's `bucket`.

    Each shingle is hashed once. Every band walks down the hash ring from its own starting point
    and takes the line's first `band_size` distinct shingles. A single sort therefore yields the
    whole MinHash signature, instead of one pass over the line per hash function. Skipping the few
    duplicates a band encounters is cheaper than deduplicating all of the line's shingles.
    """
    n_bands = similarity.bands
    passthrough_cols = [name for name in df.columns if name != "line"]
    starts = F.lit([(band << 64) // n_bands - (1 << 63) for band in range(n_bands)])
    encoded = F.col("encoded")
    n_chars = similarity.shingle_chars
    hashes = F.sort_array(
        let(encoded, lambda utf32: _hash_shingles_at(utf32, F.col("offsets"), n_chars))
    )
    may_be_small_set = f"size(array_distinct(slice(hashes, 1, {n_bands + n_bands // 4 + 1}))) <= {n_bands}"
    bands = (
        df.withColumn("encoded", F.encode("line", _ENCODING))
        # Explode so the offsets use codegen. Inside `transform` they would be interpreted.
        .withColumn("offsets", F.explode(F.array(_shingle_offsets(encoded, n_chars))))
        .select(*passthrough_cols, hashes.alias("hashes"))
        .withColumn(
            "hashes", F.expr(f"if({may_be_small_set}, array_distinct(hashes), hashes)")
        )
        .select(
            "*", F.posexplode(starts).alias("band", "start"), F.lit(0).alias("below")
        )
    )
    # Bitwise binary search for the number of hashes below the band's starting point.
    for bit in (1 << power for power in reversed(range(_LINE_LENGTH_BITS))):
        step = f"below | if(get(hashes, below | {bit - 1}) < start, {bit}, 0)"
        bands = bands.withColumn("below", F.expr(step))
    # In a small set, several bands would start at the same shingle, so assign starts by band index.
    bands = bands.withColumn(
        "below", F.expr(f"if(size(hashes) <= {n_bands}, band, below)")
    )
    value_cols = [f"value{n}" for n in range(similarity.band_size)]
    for value_col in value_cols:
        first_index = f"if(get(hashes, at - 1) = {value_col}, int(array_position(hashes, {value_col})) - 1, at)"
        bands = (
            bands.withColumn("at", F.expr("pmod(below - 1, size(hashes))"))
            .withColumn(value_col, F.get("hashes", "at"))
            .withColumn("below", F.expr(first_index))
        )
    return bands.select(
        *passthrough_cols, "band", F.xxhash64(*value_cols).alias("bucket")
    )


def _collect_duplicate_positions(clustered_lines: DataFrame) -> DataFrame:
    """Collect each document's sorted duplicate positions, excluding the first line per `root`."""
    line_key = F.struct(*_DOCUMENT_KEY, "place")
    clusters = clustered_lines.groupBy("root").agg(
        F.min(line_key).alias("first"), F.count("*").alias("lines")
    )
    repeated_lines = attach(
        clustered_lines, clusters.filter("lines > 1"), ["root"], "inner"
    )
    duplicates_by_doc = repeated_lines.filter(line_key != F.col("first")).groupBy(
        *_DOCUMENT_KEY
    )
    return duplicates_by_doc.agg(F.sort_array(F.collect_set("place")).alias("places"))
