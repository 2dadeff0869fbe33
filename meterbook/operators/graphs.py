"""Walks of any length through linked rows, in a logarithmic number of passes.

Each pass is a few joins whose result is written to shared scratch space. No group, chain or
neighbourhood is ever gathered in one place.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterbook.operators.joins import attach
from meterbook.scratch import materialize, outcome


@outcome
def connected_components(links: DataFrame) -> DataFrame:
    """Give each `node` the least node that it is connected with, as `component`.

    `links` has two columns of non-null nodes, and direction does not matter. The least node of a
    component gets no row, so read a missing row as "the node itself".

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which never increase the number of links.
    """
    ends = links.columns
    pairs = links.select(F.greatest(*ends).alias("high"), F.least(*ends).alias("low"))
    pairs, changes = _checkpoint_and_count(
        pairs.filter("high <> low").distinct(), F.count("*")
    )
    while changes:
        pairs, changes = _checkpoint_and_count(
            _small_star(_large_star(pairs)), F.count_if("changed")
        )
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every node's greater neighbours to the least node that it knows."""
    least = pairs.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
    return attach(pairs, least, ["low"]).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnotnull("least").alias("changed"),
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link every node and its lesser neighbours to the least of them."""
    least = pairs.groupBy("high").agg(F.min("low").alias("least"))
    moves = F.col("low") != F.col("least")
    moved = attach(pairs, least, ["high"], "inner").select(
        F.when(moves, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        (F.col("changed") | moves).alias("changed"),
    )
    return moved.groupBy("high", "low").agg(F.bool_or("changed").alias("changed"))


@outcome
def follow_chains(steps: DataFrame) -> DataFrame:
    """Walk from every node until there is no successor or the walk meets itself.

    `steps` has a unique `node`, its `successor` (one of the nodes, or null) and a `weight`. The
    result has for each `node` the `last` node of its walk, the `length` in nodes and the total
    `weight`.
    """
    start = materialize(
        steps.select(
            "node",
            "successor",
            F.col("node").alias("last"),
            F.lit(1).cast("bigint").alias("length"),
            "weight",
        )
    )
    walks, endless = _resolve_terminal_nodes(start)
    if endless:
        laps = _build_cycle_paths(start, _find_cycle_nodes(walks))
        walks, _ = _resolve_terminal_nodes(
            start.join(laps, "node", "left_anti").unionByName(laps)
        )
    return walks.drop("successor")


def _resolve_terminal_nodes(walks: DataFrame) -> tuple[DataFrame, int]:
    """Lengthen all walks as far as they end, and count those that run into a loop instead.

    While any walk can still end, some walk does in each pass.
    """
    before = None
    while True:
        walks, unfinished = _checkpoint_and_count(
            _double_pointers(walks), F.count("successor")
        )
        if unfinished in (0, before):
            return walks, unfinished
        before = unfinished


def _double_pointers(walks: DataFrame) -> DataFrame:
    """Extend each unfinished walk by the walk that starts at its successor."""
    onward = walks.select(
        F.col("node").alias("successor"), F.struct("*").alias("onward")
    )
    longer = attach(
        walks.filter("successor IS NOT NULL"), onward, ["successor"], "inner"
    ).select(
        "node",
        "onward.successor",
        "onward.last",
        (F.col("length") + F.col("onward.length")).alias("length"),
        (F.col("weight") + F.col("onward.weight")).alias("weight"),
    )
    return walks.filter("successor IS NULL").unionByName(longer)


def _find_cycle_nodes(walks: DataFrame) -> DataFrame:
    """The nodes that endless walks still arrive at, however long the walks are made."""
    walks = walks.filter("successor IS NOT NULL")
    before = None
    while True:
        reached = walks.select(F.col("successor").alias("node")).distinct()
        count = reached.count()
        if count == before:
            return reached
        walks = materialize(_double_pointers(walks))
        before = count


def _build_cycle_paths(start: DataFrame, on_loops: DataFrame) -> DataFrame:
    """The finished walk of each node on a loop: once around it, ending at its predecessor."""
    steps = start.join(on_loops, "node", "left_semi")
    steps = steps.join(
        connected_components(steps.select("node", "successor")), "node", "left"
    )
    steps = steps.withColumn("loop", F.coalesce("component", "node"))
    loops = steps.groupBy("loop").agg(
        F.count("*").alias("length"), F.sum("weight").alias("weight")
    )
    entries = steps.select(F.col("successor").alias("node"), "last", "loop")
    return (
        attach(entries, loops, ["loop"])
        .withColumn("successor", F.lit(None))
        .drop("loop")
    )


def _checkpoint_and_count(rows: DataFrame, count: Column) -> tuple[DataFrame, int]:
    """Write a pass, taking a count on the way instead of in a job of its own."""
    observed = Observation()
    saved = materialize(rows.observe(observed, count.alias("count")))
    return saved, observed.get["count"]
