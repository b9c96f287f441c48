"""Retrain the word model on user reports and promote it only if it outperforms the live model."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.errors import InputError, ModelError
from mailsift.models.storage import open_model
from mailsift.models.word import KIND, WordModel
from mailsift.operators.counting import (
    merge_term_counts,
    count_terms,
    filter_nonzero_terms,
)
from mailsift.operators.feedback import (
    KnownMail,
    count_changes,
    join_user_labels,
    last_reports,
    filter_changed_labels,
)
from mailsift.operators.metrics import CONFUSION_COLUMNS, confusion_aggregates
from mailsift.operators.records import (
    incoming_records,
    explode_subjects,
    build_training_records,
    with_subjects,
)
from mailsift.sources.files import Location, generate_unique_name
from mailsift.sources.scratch import stage
from mailsift.sources.snapshots import Snapshot
from mailsift.sources.tables import create_small_df

logger = logging.getLogger(__name__)

CURRENT, CANDIDATE = "current", "candidate"

_EVALUATION_SCHEMA = "model_name string, vocab_size bigint, tp bigint, fn bigint, fp bigint, tn bigint, live boolean"


def retrain_and_promote(
    model_path: str,
    candidate_path: str,
    labeled_df: DataFrame,
    inbox: DataFrame,
    reports: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Evaluate a retrained candidate against the live model and return confusion counts for each.

    The candidate is trained on ``labeled_df``, corrected by the mail and reports before ``cutoff``
    (treated as UTC if naive). Both models are evaluated on user-labeled mail received at or after
    the cutoff. The candidate is promoted if it makes more correct predictions without increasing
    false positives. Promotion is a single atomic publish to ``model_path``, so an interrupted or
    repeated run always leaves a complete model. The counts and the decision are stored in the
    candidate's ``trial`` metadata.
    """
    spark = labeled_df.sparkSession
    if Location(spark, model_path).path == Location(spark, candidate_path).path:
        raise InputError("the candidate needs another path than the live model")
    with open_model(spark, model_path, KIND) as live_snapshot:
        current_model = WordModel.of_snapshot(live_snapshot)
    if current_model.compat:
        raise ModelError("a compat model cannot be retrained; build it again instead")
    cutoff_utc = (
        cutoff.astimezone(UTC).replace(tzinfo=None) if cutoff.tzinfo else cutoff
    )
    cutoff_ts = F.lit(cutoff_utc.isoformat()).cast("timestamp_ntz")
    build_id = generate_unique_name("build")

    training_inputs = inbox.filter(inbox.received_at < cutoff_ts), reports.filter(
        reports.reported_at < cutoff_ts
    )
    counts = _count_corrected_terms(labeled_df, *training_inputs)
    WordModel.from_counts(
        counts, path=candidate_path, require_both_classes=False, build=build_id
    )
    candidate_snapshot = Snapshot.latest(spark, candidate_path)
    models = {
        CURRENT: current_model,
        CANDIDATE: WordModel.of_snapshot(candidate_snapshot),
    }

    holdout_df = incoming_records(
        inbox.filter(F.col("received_at") >= cutoff_ts).select("msg_id", "raw")
    )
    test_df = stage(join_user_labels(holdout_df.drop("subject"), reports), "test-mail")
    metrics = {name: _evaluate_model(model, test_df) for name, model in models.items()}
    old, new = metrics[CURRENT], metrics[CANDIDATE]
    promoted = new["tp"] + new["tn"] > old["tp"] + old["tn"] and new["fp"] <= old["fp"]
    trial = {"cutoff": cutoff_utc.isoformat(), **metrics, "promoted": promoted}
    logger.info("trial of the candidate at %s: %s", candidate_path, trial)
    candidate_snapshot.with_info(trial=trial).publish()
    if promoted:
        models[CANDIDATE].save(model_path, build=build_id, trial=trial)

    live_name = (
        CANDIDATE
        if Snapshot.latest(spark, model_path).info.get("build") == build_id
        else CURRENT
    )
    rows = [
        (n, m.stats.vocab_size, *metrics[n].values(), n == live_name)
        for n, m in models.items()
    ]
    return create_small_df(spark, rows, _EVALUATION_SCHEMA)


def _count_corrected_terms(
    labeled_df: DataFrame, inbox: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute term counts as if the reports had been merged into ``labeled_df``."""
    mail = KnownMail(with_subjects(labeled_df), with_subjects(inbox), "subjects")
    latest_reports = stage(
        last_reports(reports).select("msg_id", "label"), "last-reports"
    )
    old_labels = mail.filed_labels(latest_reports).withColumnRenamed(
        "filed_label", "old_label"
    )
    changed_df = mail.with_content(
        stage(
            filter_changed_labels(latest_reports.join(old_labels, "msg_id")),
            "changed-ids",
        )
    )
    base_counts = count_terms(build_training_records(labeled_df.select("label", "raw")))
    return filter_nonzero_terms(
        merge_term_counts(base_counts, count_changes(explode_subjects(changed_df)))
    )


def _evaluate_model(model: WordModel, test_df: DataFrame) -> dict[str, int]:
    if not model.stats.has_both_classes:
        return dict.fromkeys(CONFUSION_COLUMNS, 0)
    return model.score(test_df).agg(*confusion_aggregates()).first().asDict()
