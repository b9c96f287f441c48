"""Mix sources to target weights by hierarchical budget allocation.

A token budget is allocated down a tree, such as domain, language and source. Each node divides its
budget among its children by weight. A child that cannot supply its share is capped at its capacity,
and the shortfall is redistributed to its siblings; only what they cannot cover goes to the parent's
siblings. Each leaf then reads its documents epoch after epoch, each epoch in its own seeded
order, until its budget is reached.

The plan is one row per leaf: its full epochs and the cutoff of the final partial epoch. Applying
it is a lookup and a filter, so texts are never sorted, and neither is a large leaf.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.llm.texts import WORD_PATTERN, document_id
from mailsift.operators.lookup import Lookup
from mailsift.sources.scratch import stage

UNKNOWN = "unknown"

_WEIGHT_UNITS = 1_000_000
_DOCUMENTS_PER_BLOCK = 256
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Level:
    """One level of the tree: the column that names its nodes, and their relative weights.

    A null name becomes ``unknown``. Names without a weight get ``default_weight``, and a node of
    weight 0 gets no budget. Weights are rounded to six decimal places.
    """

    name: str
    key: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= w <= _WEIGHT_UNITS
            for w in (self.default_weight, *self.weights.values())
        ):
            raise InputError(
                f"the weights of {self.name} must lie between 0 and {_WEIGHT_UNITS}"
            )

    def weight_of(self, node: Column) -> Column:
        """Return a node's weight as a fixed-point integer."""
        cases = [
            F.when(node == k, round(w * _WEIGHT_UNITS)) for k, w in self.weights.items()
        ]
        return F.coalesce(
            *cases, F.lit(round(self.default_weight * _WEIGHT_UNITS))
        ).cast("bigint")


def estimate_token_count() -> Column:
    """Estimate tokens cheaply as the word count of ``text`` plus one end-of-document token."""
    return F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))) + 1


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    ``leaves`` has a row per leaf: its ``path`` of names, its ``documents``, ``tokens`` and
    ``budget``, its ``full_epochs``, and ``last_draw``, the inclusive cutoff of its partial epoch.
    """

    levels: Sequence[Level]
    seed: int
    sizes: DataFrame
    leaves: Lookup

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        levels: Sequence[Level],
        budget: int | None = None,
        max_epochs: float = 4.0,
        seed: int = 0,
        tokens: Column | None = None,
    ) -> Mixture:
        """Plan a sample of ``budget`` tokens, by default the total in ``docs``.

        Each leaf is capped at ``max_epochs`` times its tokens; if that falls short of the
        budget, the mixture is smaller. Leaf budgets are integers that add up exactly, and
        rounding ties are broken by name. Documents are never split, so a leaf ends with the one that
        reaches its budget. Rows of a leaf that share a ``doc_id``, null included, all count and
        are sampled together. ``tokens`` defaults to ``estimate_token_count``; a null count is 0.
        Empty input gives an empty mixture.
        """
        if not levels or not 0 < max_epochs < math.inf or (budget or 0) < 0:
            raise InputError(
                "a mixture needs a level, positive epochs and a budget of 0 or more"
            )
        token_count = F.greatest(
            estimate_token_count() if tokens is None else tokens, F.lit(0)
        ).cast("bigint")
        sizes = docs.select(document_id(), _path(levels), token_count.alias("n_tokens"))
        sizes = stage(sizes, "mixture-sizes")
        totals = F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        leaf_totals = stage(sizes.groupBy("path").agg(*totals), "mixture-supply")
        budgets = leaf_totals.join(
            allocate_leaf_budgets(leaf_totals, levels, budget, max_epochs), "path"
        )
        budgets = budgets.withColumn(
            "full_epochs", F.expr("budget DIV greatest(tokens, 1)")
        )
        budget_lookup = Lookup.measured(
            stage(_with_leaf_key(budgets), "mixture-budgets"), "leaf"
        )
        leaves = budget_lookup.table.join(
            _sampling_cutoffs(sizes, budget_lookup, seed), "leaf", "left"
        )
        return cls(
            levels,
            seed,
            sizes,
            Lookup(stage(leaves, "mixture"), ["leaf"], budget_lookup.size),
        )

    def selection(self) -> DataFrame:
        """Return one row per document and epoch in which it is sampled.

        The columns are ``doc_id``, one per level, ``epoch`` (from 0), ``draw`` (the sort key within
        the leaf's epoch), ``n_tokens`` and ``leaf_budget``.
        """
        level_columns = [
            F.col("path")[depth].alias(level.name)
            for depth, level in enumerate(self.levels)
        ]
        draw = _draw(self.seed, F.col("epoch")).alias("draw")
        return self._epochs(self.sizes).select(
            "doc_id",
            *level_columns,
            "epoch",
            draw,
            "n_tokens",
            F.col("budget").alias("leaf_budget"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row once per epoch in which it is sampled, with all its columns unchanged."""
        rows = docs.select(
            F.struct("*").alias("row"), document_id(), _path(self.levels)
        )
        return self._epochs(rows).select("row.*")

    def _epochs(self, df: DataFrame) -> DataFrame:
        with_plan = self.leaves.select("budget", "full_epochs", "last_draw").attach(
            _with_leaf_key(df)
        )
        in_partial_epoch = _draw(self.seed, F.col("full_epochs")) <= F.col("last_draw")
        num_epochs = (
            F.col("full_epochs") + F.when(in_partial_epoch, 1).otherwise(0)
        ).cast("int")
        epochs = F.when(num_epochs > 0, F.sequence(F.lit(0), num_epochs - 1))
        return with_plan.withColumn("epoch", F.explode(epochs))


def with_reading_order(stored_docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``epoch`` and ``draw`` to the stored copies of a mixture's documents.

    A token store is ordered by id, so a document's copies are adjacent and distinguished by
    ``start``. Sorting by ``epoch`` and then ``draw`` restores the mixture's seeded order.
    """
    doc_window = Window.partitionBy("doc_id", "ids_crc32").orderBy("start")
    with_epoch = stored_docs.withColumn("epoch", F.row_number().over(doc_window) - 1)
    return with_epoch.withColumn("draw", _draw(seed, F.col("epoch")))


def allocate_leaf_budgets(
    leaf_totals: DataFrame,
    levels: Sequence[Level],
    budget: int | None,
    max_epochs: float,
) -> DataFrame:
    """Return ``path`` and ``budget`` per leaf, given ``path`` and ``tokens`` in ``leaf_totals``."""
    weights = [
        level.weight_of(F.col("path")[depth]) for depth, level in enumerate(levels)
    ]
    is_included = F.array_min(F.array(*weights)) > 0
    capacity = F.sum(
        F.when(is_included, F.floor(F.col("tokens") * max_epochs)).otherwise(0)
    )

    def path_prefix(depth: int) -> Column:
        return F.slice("path", 1, depth)

    total_budget = F.sum("tokens") if budget is None else F.lit(budget).cast("bigint")
    budgets = leaf_totals.groupBy(path_prefix(0).alias("path")).agg(
        total_budget.alias("budget")
    )
    for depth, weight in enumerate(weights):
        children = leaf_totals.groupBy(path_prefix(depth + 1).alias("path")).agg(
            capacity.alias("capacity")
        )
        children = children.select(
            "*", path_prefix(depth).alias("parent"), weight.alias("weight")
        )
        budgets = _allocate_child_budgets(
            children.join(budgets.withColumnRenamed("path", "parent"), "parent")
        )
    return budgets


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Divide each parent's ``budget`` by ``weight``, capping each child at its ``capacity``.

    In ascending order of capacity per weight, a child is exhausted if its share of the remaining
    budget would reach its capacity. The others split the remainder, rounding cumulatively.
    """
    parent_window = Window.partitionBy("parent")
    ordered_window = parent_window.orderBy(F.try_divide("capacity", "weight"), "path")
    preceding = ordered_window.rowsBetween(*_PRECEDING_ROWS)
    weight = F.col("weight")
    capacity = F.col("capacity")

    def multiply_exact(left: Column, right: Column) -> Column:
        return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")

    remaining_budget = F.col("budget") - F.zeroifnull(F.sum(capacity).over(preceding))
    remaining_weight = F.sum(weight).over(parent_window) - F.zeroifnull(
        F.sum(weight).over(preceding)
    )
    is_exhausted = F.col("exhausted")
    uncapped_weight = F.when(is_exhausted, 0).otherwise(weight)
    uncapped_budget = F.col("budget") - F.sum(
        F.when(is_exhausted, capacity).otherwise(0)
    ).over(parent_window)
    preceding_weight = F.zeroifnull(F.sum(uncapped_weight).over(preceding))

    def cumulative_share(cumulative_weight: Column) -> Column:
        total_weight = F.greatest(F.sum(uncapped_weight).over(parent_window), F.lit(1))
        return F.call_function(
            "div", multiply_exact(uncapped_budget, cumulative_weight), total_weight
        )

    share = cumulative_share(preceding_weight + weight) - cumulative_share(
        preceding_weight
    )
    return children.withColumn(
        "exhausted",
        multiply_exact(capacity, remaining_weight)
        <= multiply_exact(remaining_budget, weight),
    ).select("path", F.when(is_exhausted, capacity).otherwise(share).alias("budget"))


def _sampling_cutoffs(sizes: DataFrame, leaves: Lookup, seed: int) -> DataFrame:
    """Return, per leaf, the draw of the document at which its partial epoch reaches the budget.

    Draws are range-partitioned into about as many blocks as a block has documents. Cumulative block
    totals locate the block containing the cutoff, and only that block's documents are sorted.
    """
    num_docs = F.col("documents")
    num_blocks = F.ceil(
        F.least(F.sqrt(num_docs), num_docs / _DOCUMENTS_PER_BLOCK)
    ).alias("blocks")
    remaining_tokens = (F.col("budget") - F.col("full_epochs") * F.col("tokens")).alias(
        "wanted"
    )
    draws = (
        leaves.select("full_epochs", num_blocks, remaining_tokens)
        .attach(_with_leaf_key(sizes).drop("path"))
        .filter("wanted > 0")
        .withColumn("draw", _draw(seed, F.col("full_epochs")))
        .withColumn(
            "block", F.shiftright(F.shiftright("draw", 32) * F.col("blocks"), 32)
        )
    )

    def find_cutoff(df: DataFrame, order_column: str) -> DataFrame:
        preceding = (
            Window.partitionBy("leaf")
            .orderBy(order_column)
            .rowsBetween(*_PRECEDING_ROWS)
        )
        return (
            df.groupBy("leaf", "wanted", order_column)
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .withColumn(
                "wanted",
                F.col("wanted") - F.zeroifnull(F.sum("n_tokens").over(preceding)),
            )
            .filter("wanted BETWEEN 1 AND n_tokens")
            .select("leaf", order_column, "wanted")
        )

    cutoff_blocks = stage(find_cutoff(draws, "block"), "mixture-blocks")
    cutoff_blocks = Lookup(cutoff_blocks, ["leaf", "block"], leaves.size)
    candidates = cutoff_blocks.matching(draws.drop("wanted"))
    return find_cutoff(candidates, "draw").select(
        "leaf", F.col("draw").alias("last_draw")
    )


def _path(levels: Sequence[Level]) -> Column:
    names = (F.coalesce(level.key.cast("string"), F.lit(UNKNOWN)) for level in levels)
    return F.array(*names).alias("path")


def _with_leaf_key(df: DataFrame) -> DataFrame:
    return df.withColumn("leaf", F.to_json("path"))


def _draw(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), epoch.cast("bigint"), "doc_id")
