"""Grouped word models, such as one per fold, day, domain or customer.

All models share two tables keyed by a model column, so the number of shuffles needed to build
and apply them does not depend on the number of models. In the input counts, a row with a null
term is a placeholder: it adds no counts but ensures that its group gets a model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mailsift.labels import CLASSES
from mailsift.models.word import STAT_COLUMNS, TERMS_TABLE, build_word_rule
from mailsift.operators.counting import filter_nonzero_terms
from mailsift.operators.lookup import CALENDAR_SIZE, Lookup, TableSize
from mailsift.operators.scoring import (
    finalize_scores,
    build_class_rules,
    sum_weights,
    with_verdict,
)
from mailsift.sources.scratch import stage
from mailsift.sources.snapshots import Snapshot

STATS_TABLE = "stats"

# Word model scoring rules that read the model statistics from each row's columns.
RULES_FROM_COLUMNS = build_class_rules(
    lambda label: build_word_rule(
        f"p_{label}", f"{label}_terms", "vocab_size", f"{label}_count"
    )
)

_SIZE_COLUMNS = ("spam_terms", "ham_terms", "vocab_size")


def with_priors(sizes: DataFrame) -> DataFrame:
    """Add ``p_spam`` and ``p_ham`` from vocabulary sizes. Both are null if a class has no terms."""
    total = "IF(spam_terms > 0 AND ham_terms > 0, spam_terms + ham_terms, NULL)"
    return sizes.selectExpr(
        "*", *(f"{label}_terms / {total} AS p_{label}" for label in CLASSES)
    )


@dataclass(frozen=True)
class WordModelSet:
    """Term counts keyed by model and term, and statistics keyed by model."""

    terms: Lookup
    stats: Lookup

    def score(
        self, records: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()
    ) -> DataFrame:
        """Score each record with the model matching its model key, and add that model's statistics.

        Scores and verdict are null if the model does not exist or has an empty class.
        """
        keys = [*self.stats.on, *keys]
        weight_sums = sum_weights(records, keys, self.terms, RULES_FROM_COLUMNS, extra)
        return with_verdict(
            finalize_scores(self.stats.attach(weight_sums), RULES_FROM_COLUMNS)
        )

    @classmethod
    def of_snapshot(cls, snapshot: Snapshot, model_col: str) -> WordModelSet:
        """Load the models from a snapshot's terms and statistics tables, keyed by ``model_col``."""
        terms = Lookup.measured(snapshot.table(TERMS_TABLE), model_col, "term")
        stats = Lookup.measured(
            snapshot.table(STATS_TABLE).select(model_col, *STAT_COLUMNS), model_col
        )
        return cls(terms, stats)

    @classmethod
    def leaving_out(
        cls, counts: DataFrame, fold_col: str, num_folds: int
    ) -> WordModelSet:
        """Build leave-one-fold-out models from term counts per ``fold_col``.

        Each model has the total counts minus those of its held-out fold. It keeps only the terms
        that occur in that fold, since no others are looked up during scoring.
        """
        term_window = Window.partitionBy("term")
        is_first_fold = F.col(fold_col) == F.min(fold_col).over(term_window)
        model_counts = _with_leave_one_out_counts(
            counts.withColumn("is_first_fold", is_first_fold), term_window
        )

        # Count each term only in its first fold, so the partial sizes sum to the full model's.
        partial_sizes = [
            F.count_if(F.col("is_first_fold") & is_member).alias(f"{size}_share")
            for size, is_member in _vocab_membership_flags("total").items()
        ]
        per_fold = model_counts.groupBy(fold_col).agg(
            *partial_sizes, *_vocab_growth_aggregates()
        )
        sizes = (
            (F.sum(f"{size}_share").over(Window.partitionBy()) - F.col(size)).alias(
                size
            )
            for size in _SIZE_COLUMNS
        )
        return cls._of(
            model_counts,
            per_fold.select(fold_col, *sizes),
            fold_col,
            TableSize(num_folds),
        )

    @classmethod
    def as_of(cls, counts: DataFrame, date_col: str) -> WordModelSet:
        """Build a point-in-time model for each date from the count deltas of all earlier dates.

        Counts with a null date precede all others. Each model keeps only the terms that have a
        row on its date, so add zero-count rows for any other terms that scoring will look up.
        """
        window = Window.orderBy(date_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        model_counts = _with_leave_one_out_counts(counts, window.partitionBy("term"))
        per_date = model_counts.groupBy(date_col).agg(*_vocab_growth_aggregates())
        sizes = (
            (F.sum(size).over(window) - F.col(size)).alias(size)
            for size in _SIZE_COLUMNS
        )
        return cls._of(
            model_counts, per_date.select(date_col, *sizes), date_col, CALENDAR_SIZE
        )

    @classmethod
    def _of(
        cls,
        counts: DataFrame,
        sizes: DataFrame,
        model_col: str,
        max_stats_size: TableSize,
    ) -> WordModelSet:
        terms = counts.select(model_col, "term", "spam_count", "ham_count").filter(
            F.isnotnull(model_col)
        )
        stats = Lookup(with_priors(sizes), [model_col], max_stats_size)
        return cls(
            Lookup.measured(filter_nonzero_terms(terms), model_col, "term"), stats
        )


def _with_leave_one_out_counts(counts: DataFrame, window: WindowSpec) -> DataFrame:
    """Add window sums as ``<label>_total``, and replace each count with the total excluding it."""
    totals = counts.withColumns(
        {f"{c}_total": F.sum(f"{c}_count").over(window) for c in CLASSES}
    )
    leave_one_out = {
        f"{c}_count": F.col(f"{c}_total") - F.col(f"{c}_count") for c in CLASSES
    }
    return stage(totals.withColumns(leave_one_out), "model-terms")


def _vocab_membership_flags(suffix: str) -> dict[str, Column]:
    """Return a term membership flag per vocabulary size, based on ``<label>_<suffix>`` counts."""
    in_spam, in_ham = (
        F.isnotnull("term") & (F.col(f"{c}_{suffix}") > 0) for c in CLASSES
    )
    return dict(zip(_SIZE_COLUMNS, (in_spam, in_ham, in_spam | in_ham)))


def _vocab_growth_aggregates() -> list[Column]:
    """Return aggregates for the vocabulary growth from adding a group's own counts to its model."""
    before = _vocab_membership_flags("count")
    after = _vocab_membership_flags("total")
    return [
        (F.count_if(after[size]) - F.count_if(before[size])).alias(size)
        for size in after
    ]
