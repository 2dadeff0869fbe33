"""Distributed union-find (connected components) using only the DataFrame API."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.steps import Step, save
from meterbook.operators.joins import attach

# Edges are tiny, so give each task enough of them to amortize its startup overhead.
LINKS_PER_TASK = 250_000

# Number of parent pointers followed per iteration, beyond the immediate parent.
_HOPS_PER_ITERATION = 3


def union_find(edges: Step) -> Step:
    """Map each non-root `node` to its `root`, the minimum node in its connected component.

    Each row of `edges` connects a `node` to a smaller `root`. In each iteration, every node takes
    its minimum neighbour as its parent, paths are compressed, and edges between trees are moved to
    their roots for the next iteration to merge. Tree depth shrinks by a constant factor each time.
    Only joins and partial aggregates are used, so no task has to hold an entire component.
    """
    while edges.count:
        edges = replace(
            edges, rows=edges.rows.coalesce(math.ceil(edges.count / LINKS_PER_TASK))
        )
        ancestors = save(_jump_to_ancestors(edges), climbing=F.count_if("climbing"))
        forest = replace(ancestors, rows=ancestors.rows.drop("climbing"))
        endpoints = find(
            edges.rows.toDF("one", "other"), forest, "one"
        ).withColumnRenamed("root", "top")
        cross_tree_edges = find(endpoints, forest, "other").filter("top <> root")
        root_edges = save(
            cross_tree_edges.selectExpr(
                "greatest(top, root) AS node", "least(top, root) AS root"
            ).distinct()
        )
        if not root_edges.count and not ancestors.figures["climbing"]:
            return forest
        edges = forest + root_edges
    return edges


def find(df: DataFrame, roots: Step, node_col: str = "node") -> DataFrame:
    """Add the `root` of `node_col`, defaulting to the node itself if it is not in `roots`."""
    root_lookup = roots.lookup.select(F.col("node").alias(node_col), "root")
    return attach(df, root_lookup, [node_col]).withColumn(
        "root", F.coalesce("root", node_col)
    )


def _jump_to_ancestors(edges: Step) -> DataFrame:
    """Set each node's `root` to an ancestor. `climbing` is true if the last hop changed it."""
    ancestors = edges.rows.groupBy("node").agg(F.min("root").alias("root"))
    parents = replace(
        edges, rows=ancestors
    )  # A subset of `edges`, whose size is an upper bound.
    for _ in range(_HOPS_PER_ITERATION):
        ancestors = find(
            ancestors.select("node", F.col("root").alias("below")), parents, "below"
        )
    return ancestors.selectExpr("node", "root", "root <> below AS climbing")
