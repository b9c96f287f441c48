"""Jobs that apply user reports to the stored corpus, the saved model and the verdicts.

Each output tracks the reports it has already processed, so the jobs are idempotent. They accept
either all reports or only new ones, in any order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.models import word
from mailsift.models.storage import open_model
from mailsift.models.word import WordModel
from mailsift.models.word_updates import learn_from_reports
from mailsift.operators.feedback import KnownMail, apply_reports
from mailsift.operators.records import (
    filter_labeled,
    with_subjects,
    build_incoming_records,
)
from mailsift.plans import VERDICTS_TABLE
from mailsift.sources.mail import MESSAGES_TABLE
from mailsift.sources.scratch import stage
from mailsift.sources.snapshots import DELETED_COLUMN, Snapshot, publish_table


@dataclass(frozen=True)
class ModelUpdate:
    """The updated model, and ``term, spam_change, ham_change`` for each affected term."""

    model: WordModel
    changes: DataFrame


def store_corpus(labeled_df: DataFrame, corpus_path: str) -> DataFrame:
    """Publish the ham and spam messages as a corpus that build jobs can use as an input table.

    ``filed_label`` preserves each message's original label.
    """
    messages = filter_labeled(labeled_df).selectExpr(
        "msg_id", "label", "label AS filed_label", "raw"
    )
    return publish_table(messages, corpus_path, MESSAGES_TABLE)


def merge_reports(
    corpus_path: str, labeled_df: DataFrame, inbox: DataFrame, reports: DataFrame
) -> DataFrame:
    """Insert, relabel and delete corpus messages based on reports, and return the merged corpus.

    Only changed messages are written. Reports for unknown messages are saved to the corpus's
    unmatched reports table.
    """
    corpus = Snapshot.latest(reports.sparkSession, corpus_path)
    if MESSAGES_TABLE not in corpus:
        raise InputError(f"there is no stored corpus at {corpus_path}")
    draft, changed_df = apply_reports(
        corpus, KnownMail(labeled_df, inbox, "raw"), reports
    )
    updates = changed_df.select(
        "msg_id", "label", "filed_label", "raw", F.isnull("label").alias(DELETED_COLUMN)
    )
    return (
        draft.upsert(MESSAGES_TABLE, updates, ["msg_id"])
        .compact()
        .publish()
        .table(MESSAGES_TABLE)
    )


def update_word_model(
    model_path: str, labeled_df: DataFrame, inbox: DataFrame, reports: DataFrame
) -> ModelUpdate:
    """Incrementally update a model trained on ``labeled_df`` to match the merged corpus."""
    with open_model(reports.sparkSession, model_path, word.KIND) as snapshot:
        # Open the terms now to fail fast on a corrupt model, before any mail is read.
        WordModel.of_snapshot(snapshot)
    mail = KnownMail(with_subjects(labeled_df), with_subjects(inbox), "subjects")
    draft, changes = learn_from_reports(snapshot, mail, reports)
    renames = {"spam_count": "spam_change", "ham_count": "ham_change"}
    return ModelUpdate(
        WordModel.of_snapshot(draft.publish()), changes.withColumnsRenamed(renames)
    )


def rescore_verdicts(
    spark: SparkSession, model_path: str, verdicts_path: str
) -> DataFrame:
    """Rescore a published verdict table with a newer model and return rows whose verdict changed.

    The table stores each message's subject, so the source mail is not reread. Each returned row
    has the new scores, ``old_verdict`` and ``new_verdict``.
    """
    model = WordModel.load(spark, model_path)
    snapshot = Snapshot.latest(spark, verdicts_path)
    stored_df = snapshot.table(VERDICTS_TABLE)
    if (
        not set(model.score_columns) <= set(stored_df.columns)
        or "status" in stored_df.columns
    ):
        raise InputError(f"the verdicts at {verdicts_path} were made by other rules")

    previous_df = stored_df.drop(*model.score_columns).withColumnRenamed(
        "verdict", "old_verdict"
    )
    records = build_incoming_records(previous_df, model.compat)
    scored_df = stage(model.score(records, ["msg_id", "old_verdict"]), "rescored")
    snapshot.upsert(
        VERDICTS_TABLE, scored_df.select(*stored_df.columns), ["msg_id"]
    ).compact().publish()
    changed_df = scored_df.filter("verdict != old_verdict").drop("token_count")
    return changed_df.withColumnRenamed("verdict", "new_verdict")
