"""Incremental updates to a saved word model from count deltas, upserting only changed terms."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.errors import ModelError
from mailsift.models.word import TERMS_TABLE, WordModel, WordStats
from mailsift.operators.counting import merge_term_counts
from mailsift.operators.feedback import KnownMail, apply_reports, count_changes
from mailsift.operators.lookup import TableSize
from mailsift.operators.records import explode_subjects
from mailsift.sources.scratch import stage
from mailsift.sources.snapshots import DELETED_COLUMN, Snapshot


def apply_count_deltas(snapshot: Snapshot, deltas: DataFrame) -> Snapshot:
    """Return a draft snapshot with ``deltas`` added to the counts and the statistics updated.

    ``deltas`` should be materialized, as it is read several times. A term is deleted when both its
    counts reach 0. An empty snapshot is treated as a model with no terms. Any calibration is
    dropped, as it was fitted to the old margins.
    """
    if TERMS_TABLE not in snapshot:
        draft = snapshot.put(TERMS_TABLE, deltas)
        return draft.with_info(**WordModel.over(draft.table(TERMS_TABLE)).description())

    model = WordModel.of_snapshot(snapshot)
    if model.compat:
        raise ModelError("a compat model cannot be updated; build it again instead")
    counts = merge_term_counts(model.terms.join(deltas, "term", "left_semi"), deltas)
    updates = counts.withColumn(
        DELETED_COLUMN, F.expr("spam_count = 0 AND ham_count = 0")
    )
    draft = snapshot.upsert(TERMS_TABLE, updates, ["term"])
    updated_model = _with_updated_stats(model, draft.last_write(TERMS_TABLE), deltas)
    return draft.with_info(calibration=None, **updated_model.description()).compact()


def learn_from_reports(
    snapshot: Snapshot, mail: KnownMail, reports: DataFrame
) -> tuple[Snapshot, DataFrame]:
    """Apply unprocessed reports to the model, returning the draft snapshot and the count deltas.

    ``mail`` must have ``subjects`` as its content, and the model must have been trained on its
    original labels. Only relabelled messages are tokenized.
    """
    if snapshot.info.get("pruned_by"):
        raise ModelError(
            "a pruned model cannot unlearn; update the full model and prune it again"
        )
    draft, relabeled = apply_reports(snapshot, mail, reports)
    deltas = stage(count_changes(explode_subjects(relabeled)), "count-changes")
    return apply_count_deltas(draft, deltas), deltas


def _with_updated_stats(
    model: WordModel, new_counts: DataFrame, deltas: DataFrame
) -> WordModel:
    """Return ``model`` with its statistics updated incrementally from only the changed terms."""
    joined = new_counts.join(deltas.toDF("term", "spam_change", "ham_change"), "term")
    # Emit each term's new counts with sign +1 and old counts with -1, so sums give the net change.
    signed_counts = joined.selectExpr(
        "term",
        "stack(2, 1, spam_count, ham_count, -1, spam_count - spam_change, ham_count - ham_change)"
        " AS (sign, spam, ham)",
    )
    diff = (
        signed_counts.agg(
            F.expr("sum(sign) FILTER (WHERE spam > 0) AS spam_terms"),
            F.expr("sum(sign) FILTER (WHERE ham > 0) AS ham_terms"),
            F.expr("sum(sign) FILTER (WHERE spam > 0 OR ham > 0) AS terms"),
            F.expr(
                "sum(sign * octet_length(term)) FILTER (WHERE spam > 0 OR ham > 0) AS bytes"
            ),
            F.expr("count_if(spam < 0 OR ham < 0) AS negative"),
        )
        .fillna(0)
        .first()
    )
    if diff.negative:
        raise ModelError("the model cannot unlearn mail that it was not built from")
    size = model.size + TableSize(diff.terms, diff.bytes)
    stats = model.stats
    spam_terms = stats.spam_terms + diff.spam_terms
    ham_terms = stats.ham_terms + diff.ham_terms
    return replace(
        model, stats=WordStats.of_sizes(spam_terms, ham_terms, size.rows), size=size
    )
