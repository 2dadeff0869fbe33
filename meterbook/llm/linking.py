"""Connected components of similar sets from LSH band buckets, using only DataFrame functions.

Any two sets that share a bucket and meet the similarity threshold end up in the same component,
regardless of bucket size. Large buckets are never expanded into all pairs or sent to a single task:

1. Members of a small bucket are compared pairwise. Members of a large bucket are compared only
   with its most connected member (the hub), which clusters near-duplicates in linear time.
2. If a large bucket still spans several components, an exact prefix-filtered join (Xiao et al.,
   "Efficient Similarity Joins for Near Duplicate Detection", 2008) finds all links between them.
   Sets that merely share a passage have no rare element in common, so they are not compared.
   Sets containing a rare element are first compared with one leader, which merges most of them.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.llm.steps import Step, save, write
from meterbook.llm.union_find import find, union_find
from meterbook.operators.joins import attach

# Maximum bucket size for pairwise comparison. Affects how links are found, not whether they are.
SMALL_BUCKET_SIZE = 8


@dataclass(frozen=True)
class SetSource:
    """The sets to link, each identified by a 64-bit `node`.

    `fetch` takes a DataFrame with one row per `node` and adds its `content` and set `size`, so
    that only candidates are loaded and measured. `elements` converts `content` to an array of
    elements, which may contain duplicates.
    """

    fetch: Callable[[DataFrame], DataFrame]
    elements: Callable[[Column], Column]
    min_jaccard_percent: int

    def __post_init__(self) -> None:
        if not 0 < self.min_jaccard_percent <= 100:
            raise ValueError("the least similarity must be from 1 to 100 percent")

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets with the given sizes and overlap meet the Jaccard threshold."""
        # Spark re-evaluates `overlap` for each reference, so the inequality uses it only once.
        percent = self.min_jaccard_percent
        total_size = size.cast("bigint") + other_size
        return (100 + percent) * overlap.cast("bigint") >= percent * total_size


def link_similar(entries: DataFrame, sets: SetSource) -> Step:
    """Return the `root` of each `node` that is directly or transitively linked to a smaller one.

    `entries` has one or more rows for each `bucket` of each `node`.
    """
    buckets = entries.groupBy("bucket").agg(
        (F.min("node") < F.max("node")).alias("shared")
    )
    buckets = save(buckets.filter("shared").select("bucket"))
    members = entries.select("bucket", "node").join(
        buckets.lookup, "bucket", "left_semi"
    )
    members = write(members.distinct())
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("members"))
    hot_keys = save(bucket_sizes.filter(F.col("members") > SMALL_BUCKET_SIZE)).lookup
    small, large = (
        attach(members, hot_keys, ["bucket"], how) for how in ("left_anti", "inner")
    )
    contents = write(sets.fetch(save(members.select("node").distinct()).lookup))

    small_pairs = small.join(small.toDF("bucket", "other"), "bucket").filter(
        "node > other"
    )
    pairs = small_pairs.select("node", "other").union(_pair_with_hubs(large))
    verifier = _Verifier(contents, sets)
    roots = union_find(verifier.links_among(pairs))

    unresolved = save(_filter_multi_component_buckets(find(large, roots)))
    if not unresolved.count:
        return roots
    prefixes = write(_build_prefixes(contents.join(unresolved.lookup, "node"), sets))
    for generate_pairs in (_pair_with_leaders, _pair_across_components):
        new_links = verifier.links_among(generate_pairs(find(prefixes, roots), sets))
        roots = union_find(roots + new_links) if new_links.count else roots
    return roots


class _Verifier:
    """Verifies candidate pairs against their full sets, comparing each pair at most once."""

    def __init__(self, contents: DataFrame, sets: SetSource) -> None:
        self._contents = contents
        self._sets = sets
        self._compared = []

    def links_among(self, pairs: DataFrame) -> Step:
        """Return the previously unseen (`node`, `other`) pairs that meet the Jaccard threshold."""
        pairs = pairs.selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS root"
        )
        for previous in self._compared:
            pairs = pairs.join(previous.lookup, ["node", "root"], "left_anti")
        others = self._contents.selectExpr(
            "node AS root", "size AS other_size", "content AS other"
        )
        joined = pairs.distinct().join(self._contents, "node").join(others, "root")

        # A set difference builds one hash set, whereas an intersection builds two.
        difference = F.array_except(
            *map(self._sets.elements, [F.col("content"), F.col("other")])
        )
        sizes = F.col("size"), F.col("other_size")
        is_similar = self._sets.suffices(F.col("size") - F.size(difference), *sizes)
        passes_size_filter = self._sets.suffices(F.least(*sizes), *sizes)
        results = joined.select(
            "node", "root", (passes_size_filter & is_similar).alias("linked")
        )
        compared = save(results, links=F.count_if("linked"))
        self._compared.append(compared)
        links = compared.rows.filter("linked").drop("linked")
        return replace(compared, rows=links, count=compared.figures["links"])


def _pair_with_hubs(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's hub: the member with the largest total bucket size."""
    degrees = members.groupBy("node").agg(F.sum("members").alias("company"))
    hub = F.max(F.struct("company", "node"))["node"].alias("other")
    hubs = members.join(degrees, "node").groupBy("bucket").agg(hub)
    return (
        attach(members, hubs, ["bucket"], "inner")
        .filter("node <> other")
        .select("node", "other")
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the nodes and their roots from buckets that span more than one component."""
    buckets = members.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("split")
    )
    unresolved = attach(members, buckets.filter("split"), ["bucket"], "left_semi")
    return unresolved.select("node", "root").distinct()


def _build_prefixes(nodes: DataFrame, sets: SetSource) -> DataFrame:
    """Return each `element` that could be a set's first match with a similar set of another root.

    With elements sorted by ascending frequency, the overlap of two sets is bounded by the number
    of elements either has `left` from their first match onwards. Elements found in only one
    component are treated as the rarest. The result identifies each element by its `_rank`.
    """
    # A separate column builds the set in generated code. A plain `explode` would build it twice.
    nodes = nodes.withColumn("set", F.array_distinct(sets.elements(F.col("content"))))
    elements = nodes.select(
        "node", "root", "size", F.explode_outer("set").alias("element")
    )
    counts = elements.groupBy("element").agg(
        F.count("*").alias("holders"), (F.min("root") < F.max("root")).alias("crosses")
    )
    rank = _rank(F.col("element"), F.col("holders")).alias("rank")
    shared_elements = save(counts.filter("crosses").select("element", rank))
    return (
        elements.join(shared_elements.lookup, "element")
        .groupBy("node")
        .agg(
            F.max("size").alias("size"),
            F.sort_array(F.collect_list("rank")).alias("ranks"),
        )
        .select(
            "node",
            "size",
            F.posexplode(F.reverse("ranks")).alias("commoner", "element"),
        )
        .select("node", "size", "element", (F.col("commoner") + 1).alias("left"))
        .filter(sets.suffices(F.col("left"), F.col("size"), F.col("left")))
    )


def _rank(element: Column, frequency: Column) -> Column:
    """Encode an element as an integer that sorts rare ones first, so a set sorts as one array.

    Collisions can only add candidate pairs; they never drop a link.
    """
    log_frequency = F.floor(8 * F.log2(frequency))
    return F.shiftleft(log_frequency, 54).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(element), 10)
    )


def _pair_with_leaders(prefixes: DataFrame, sets: SetSource) -> DataFrame:
    """Pair each set with one `other` per element: the set with the highest `left`/`size` ratio."""
    index = _index_prefixes(prefixes, sets)
    leader = F.max_by(F.struct("*"), F.col("other_left") / F.col("other_size")).alias(
        "leader"
    )
    leaders = index.groupBy("element").agg(leader).select("leader.*")
    return prefixes.join(leaders, "element").filter(_is_candidate_pair(sets))


def _pair_across_components(prefixes: DataFrame, sets: SetSource) -> DataFrame:
    """Pair each set with every candidate `other` of equal or smaller size.

    Whole components are pruned first, so members of the same component are never joined.
    """
    index = _index_prefixes(prefixes, sets)
    is_candidate = _is_candidate_pair(sets) & (F.col("other_size") <= F.col("size"))
    bounds = index.groupBy("element", "other_root").agg(
        F.min("other_size").alias("other_size"), F.max("other_left").alias("other_left")
    )
    probes = (
        prefixes.join(bounds, "element")
        .filter(is_candidate)
        .drop("other_size", "other_left")
    )
    return probes.join(index, ["element", "other_root"]).filter(is_candidate)


def _index_prefixes(prefixes: DataFrame, sets: SetSource) -> DataFrame:
    """Return the shorter indexing prefixes, which are sufficient for the smaller set of a pair."""
    index = prefixes.filter(sets.suffices(F.col("left"), F.col("size"), F.col("size")))
    renames = {
        "node": "other",
        "root": "other_root",
        "size": "other_size",
        "left": "other_left",
    }
    return index.withColumnsRenamed(renames)


def _is_candidate_pair(sets: SetSource) -> Column:
    can_match = sets.suffices(
        F.least("left", "other_left"), F.col("size"), F.col("other_size")
    )
    return can_match & (F.col("root") != F.col("other_root"))
