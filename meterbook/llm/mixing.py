"""Source mixing to target weights by hierarchical budgeting, using only DataFrame functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.llm.steps import save, write
from meterbook.llm.text import words
from meterbook.operators.joins import attach

# A leaf's documents are split into 256 slices by the leading bits of their sampling keys, and the
# slice containing the cutoff is split again. Only that part of the leaf is ever sorted.
_SLICE_SHIFTS = (56, 48)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: the `label` to group documents by, and each label's weight.

    Weights are relative among siblings. Unlisted and null labels use the default weight.
    """

    label: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def labels(self) -> Column:
        return (F.col(self.label) if isinstance(self.label, str) else self.label).cast(
            "string"
        )

    def weight_of(self, label: Column) -> Column:
        names = F.lit(list(self.weights)).cast("array<string>")
        weights = F.lit([float(weight) for weight in self.weights.values()]).cast(
            "array<double>"
        )
        configured_weight = F.try_element_at(F.map_from_arrays(names, weights), label)
        return F.coalesce(configured_weight, F.lit(float(self.default_weight)))


def mix_sources(
    documents: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: int = 2,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample a mixture of `total_tokens` tokens, defaulting to the input's total token count.

    The budget is allocated by weight down the tree of `levels`, e.g. domain, language and source.
    Each leaf is capped at `max_epochs` passes over its documents. A node's unused budget is
    redistributed to its siblings first, and any remainder to its parent's siblings. Each leaf then
    samples its documents in a seeded order, epoch by epoch, until it reaches its budget. Documents
    are never truncated, so a leaf may exceed its budget by less than one document.

    The result has one row per document and `epoch` (from 0), with all input columns and `n_tokens`.
    Input columns with those two names are replaced. `tokens` defaults to the word count of `text`.

    A null label forms a regular node. Documents with no tokens, or under a zero-weight node, are
    never sampled. Rows in a leaf with the same `doc_id`, including null, share a sampling key and
    are sampled together. Empty input yields empty output.
    """
    if not levels or max_epochs < 1 or (total_tokens or 0) < 0:
        raise ValueError(
            "a mixture needs a level, an epoch and a budget that is not negative"
        )
    token_count = F.size(words("text")) if tokens is None else tokens
    n_tokens = F.coalesce(token_count.cast("bigint"), F.lit(0))
    path = F.array(*(level.labels() for level in levels))

    doc_sizes = write(
        documents.select(path.alias("path"), "doc_id", n_tokens.alias("tokens"))
    )
    doc_sizes = doc_sizes.filter("tokens > 0")
    leaves = write(doc_sizes.groupBy("path").agg(F.sum("tokens").alias("tokens")))
    budgets = allocate_leaf_budgets(leaves, levels, total_tokens, max_epochs)
    epoch_exprs = "budget DIV tokens AS whole", "budget % tokens AS rest"
    epochs = save(budgets.selectExpr("path", *epoch_exprs))
    cutoffs = _compute_cutoffs(
        attach(doc_sizes, epochs.lookup, ["path"], "inner"), seed
    )
    plans = save(attach(epochs.rows, cutoffs, ["path"]))

    input_cols = [
        name for name in documents.columns if name.lower() not in ("epoch", "n_tokens")
    ]
    labeled = documents.select(
        F.struct("*").alias("row"),
        path.alias("path"),
        "doc_id",
        n_tokens.alias("n_tokens"),
    )
    in_last_epoch = F.coalesce(
        _sampling_key(seed) <= F.col("cutoff"), F.lit(False)
    ).cast("int")
    copies = F.when(F.col("n_tokens") > 0, F.col("whole").cast("int") + in_last_epoch)
    sampled = attach(labeled, plans.lookup, ["path"], "inner").select(
        "row",
        "n_tokens",
        F.posexplode(F.array_repeat(F.lit(True), copies)).alias("epoch", "drawn"),
    )
    return sampled.select(
        *(F.col("row")[name].alias(name) for name in input_cols), "epoch", "n_tokens"
    )


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None,
    max_epochs: int,
) -> DataFrame:
    """Add a token `budget` to `leaves`, which have a `path` of labels and a `tokens` count.

    Budgets are integers that sum to `total_tokens`, capped at the total capacity of the leaves.
    Leaves with a zero weight anywhere on their path are excluded.
    """
    weights = [
        level.weight_of(F.col("path")[depth]) for depth, level in enumerate(levels)
    ]
    eligible = leaves.filter(F.array_min(F.array(*weights)) > 0)
    total_budget = F.coalesce(F.lit(total_tokens).cast("bigint"), F.sum("tokens"))
    nodes = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total_budget.alias("budget")
    )
    for depth, weight in enumerate(weights):
        children = eligible.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            F.sum("tokens").alias("tokens"),
            (F.sum("tokens") * max_epochs).alias("capacity"),
        )
        children = children.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        parents = nodes.select(
            F.col("path").alias("parent"), F.col("budget").alias("to_share")
        )
        nodes = _allocate_among_siblings(attach(children, parents, ["parent"], "inner"))
    return nodes


def _allocate_among_siblings(children: DataFrame) -> DataFrame:
    """Allocate each parent's budget by weight, capping each child at its capacity.

    Sorting by capacity-to-weight ratio puts capped children first. A child is capped if its share
    of the budget left by earlier siblings is at least its capacity. The others split the remainder.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    parent_budget = F.col("to_share")
    window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    siblings = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    budget_left = parent_budget - F.sum(capacity).over(cumulative) + capacity
    weight_left = F.sum(weight).over(siblings) - F.sum(weight).over(cumulative) + weight
    flagged = children.withColumn(
        "short", budget_left * weight >= capacity * weight_left
    )

    is_capped = F.col("short")
    remainder = parent_budget - F.sum(F.when(is_capped, capacity).otherwise(0)).over(
        siblings
    )
    uncapped_weight = F.sum(F.when(~is_capped, weight))
    # Round the running total rather than each share to keep the sum exact.
    running_total = F.round(
        remainder * (uncapped_weight.over(cumulative) / uncapped_weight.over(siblings))
    )
    allocated = flagged.withColumn(
        "reached", F.coalesce(running_total.cast("bigint"), F.lit(0))
    )
    share = F.col("reached") - F.lag("reached", default=0).over(window)
    budget = F.when(is_capped, capacity).otherwise(F.least(share, capacity))
    return allocated.select("path", "tokens", budget.alias("budget"))


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents in a leaf's final, partial epoch."""
    return F.xxhash64(F.lit(seed), "whole", "doc_id")


def _compute_cutoffs(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return the sampling key at which each leaf's final epoch reaches `rest` tokens."""
    candidates = doc_sizes.filter("rest > 0").withColumn("draw", _sampling_key(seed))
    for shift in _SLICE_SHIFTS:
        sliced = candidates.withColumn("slice", F.shiftright("draw", shift))
        cutoff_slices = _find_cutoff_step(sliced, "slice")
        candidates = attach(
            sliced.drop("rest"), cutoff_slices, ["path", "slice"], "inner"
        )
    return _find_cutoff_step(candidates, "draw").select(
        "path", F.col("draw").alias("cutoff")
    )


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """Return the `step_col` value at which each leaf's running token total reaches `rest`.

    In the result, `rest` is the budget remaining at the start of that step.
    """
    steps = df.groupBy("path", "rest", step_col).agg(F.sum("tokens").alias("tokens"))
    consumed = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(step_col)
    ) - F.col("tokens")
    steps = steps.withColumn("rest", F.col("rest") - consumed)
    return steps.filter("rest BETWEEN 1 AND tokens").select("path", step_col, "rest")
