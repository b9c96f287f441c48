"""Iterative retraining of word models based on their own predictions.

Identical token lists always get the same verdict, so each pass uses one weighted row per distinct
list. Every pass writes its state to the shared checkpoint directory, which truncates the lineage,
so losing an executor only recomputes its partitions of one pass.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.verdicts import margin
from mailsift.labels import HAM, SPAM
from mailsift.models.word import MESSAGE_KEY, RECORD_KEY, WordModel, WordStats
from mailsift.operators.counting import (
    TermCounts,
    merge_term_counts,
    count_terms,
    filter_nonzero_terms,
)
from mailsift.operators.feedback import count_changes, filter_changed_labels
from mailsift.operators.lookup import Lookup
from mailsift.operators.metrics import is_correct, with_accuracy
from mailsift.operators.scoring import add_linear_scores, with_verdict
from mailsift.sources.scratch import stage
from mailsift.sources.tables import create_small_df

logger = logging.getLogger(__name__)

_HISTORY_SCHEMA = (
    "round_no int, spam_tokens bigint, ham_tokens bigint, "
    "tp bigint, fn bigint, fp bigint, tn bigint"
)


@dataclass(frozen=True)
class SelfTrainingResult:
    """The adapted ``model``, its pseudo-labelling ``teacher``, and the label changes per pass."""

    model: WordModel
    teacher: WordModel
    confidence: float
    labels_changed: list[int]

    def score(self, messages: DataFrame) -> DataFrame:
        """Add the model's scores and verdict, and the teacher's ``provisional_label``."""
        model, teacher = self.model, self.teacher
        teacher_terms = teacher.terms.selectExpr(
            "term", "spam_count AS old_spam", "ham_count AS old_ham"
        )
        term_lookup = Lookup(
            model.terms.join(teacher_terms, "term", "full"),
            ["term"],
            model.size + teacher.size,
        )
        teacher_rule = teacher.stats.margin_rule(teacher.smoothing, "old_{label}")
        scores = add_linear_scores(
            messages, MESSAGE_KEY, term_lookup, {**model.rules, "taught": teacher_rule}
        )
        pseudo_label = _confident_label(F.col("taught"), self.confidence)
        return (
            with_verdict(scores)
            .withColumn("provisional_label", pseudo_label)
            .drop("taught")
        )


def self_train(
    model: WordModel, messages: DataFrame, passes: int = 5, confidence: float = 5.0
) -> SelfTrainingResult:
    """Adapt a model to unlabelled ``msg_id, tokens`` rows using high-confidence pseudo-labels.

    Each pass reassigns labels to the messages whose absolute margin exceeds ``confidence``.
    Only changed labels update the term counts, and training stops early once none changes.
    """
    token_lists = messages.groupBy("tokens").agg(
        F.expr("min(msg_id) AS msg_id"),
        F.expr("count(*) AS copies"),
        F.expr("string(NULL) label"),
    )
    teacher, labels_changed = model, []
    for pass_no in range(1, passes + 1):
        teacher = model
        token_lists = stage(
            _reassign_pseudo_labels(teacher, token_lists, confidence),
            "provisional-labels",
        )
        changed = filter_changed_labels(token_lists)
        labels_changed.append(changed.agg(F.sum("copies")).first()[0] or 0)
        logger.info(
            "self-training pass %d changed %d labels", pass_no, labels_changed[-1]
        )
        if not labels_changed[-1]:
            break
        counts = filter_nonzero_terms(
            merge_term_counts(model.terms, count_changes(changed, weight="copies"))
        )
        model = WordModel.from_counts(counts, smoothing=model.smoothing)
    return SelfTrainingResult(model, teacher, confidence, labels_changed)


def train_on_errors(records: DataFrame, passes: int = 5) -> tuple[WordModel, DataFrame]:
    """Fit a word model, then upweight its misclassified records for ``passes`` iterations.

    Returns the final model, and a row per model with its token totals and confusion counts.
    No new terms appear, so the vocabulary sizes and priors never change.
    """
    weighted_records = records.groupBy("label", "tokens").agg(
        F.expr("min(msg_id) AS msg_id"),
        F.expr("min_by(record_no, msg_id) AS record_no"),
        F.expr("count(*) AS copies"),
    )
    token_lists = stage(weighted_records, "wordings")
    counts = TermCounts.measure(stage(_count_weighted_terms(token_lists), "terms"))
    spam_total = counts.records[SPAM]
    ham_total = counts.records[HAM]
    model = WordModel(counts.terms, WordStats.of_counts(counts), counts.size).checked()

    history = []
    for pass_no in range(passes + 1):
        model = replace(model, terms=counts.terms)
        scored = model.score(token_lists, RECORD_KEY, keep_tokens=True)
        updated_counts = merge_term_counts(
            counts.table, _count_weighted_terms(scored.filter(~is_correct()))
        )
        prev_counts, counts = counts, TermCounts.measure(stage(updated_counts, "terms"))
        # Each misclassified record was counted again, so the record totals grew by the error count.
        fn, fp = (
            counts.records[label] - prev_counts.records[label] for label in (SPAM, HAM)
        )
        token_totals = prev_counts.tokens
        history.append(
            (
                pass_no,
                token_totals[SPAM],
                token_totals[HAM],
                spam_total - fn,
                fn,
                fp,
                ham_total - fp,
            )
        )
    return model, with_accuracy(
        create_small_df(records.sparkSession, history, _HISTORY_SCHEMA)
    )


def _reassign_pseudo_labels(
    model: WordModel, token_lists: DataFrame, confidence: float
) -> DataFrame:
    """Set ``label`` to a new pseudo-label, keeping the previous one as ``old_label``."""
    previous = token_lists.selectExpr(
        "msg_id", "tokens", "copies", "label AS old_label"
    )
    scored = model.score(previous, [*MESSAGE_KEY, "old_label"], keep_tokens=True)
    return scored.select(
        *previous.columns, _confident_label(margin(), confidence).alias("label")
    )


def _confident_label(score_margin: Column, confidence: float) -> Column:
    return F.when(score_margin > confidence, SPAM).when(score_margin < -confidence, HAM)


def _count_weighted_terms(token_lists: DataFrame) -> DataFrame:
    return count_terms(token_lists, weight="copies", count_records=True)
