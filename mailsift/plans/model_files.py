"""Jobs for externally trained word models, supplied as ``model_id, model_text`` rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.models.assigned import score_by_mailbox
from mailsift.models.word import STAT_COLUMNS, TERMS_TABLE, WordModel
from mailsift.models.word_sets import STATS_TABLE
from mailsift.operators import model_files
from mailsift.operators.counting import count_terms
from mailsift.operators.feedback import join_user_labels
from mailsift.operators.lookup import Lookup
from mailsift.operators.mailboxes import with_mailbox
from mailsift.operators.records import (
    deduplicate_messages,
    incoming_records,
    explode_subjects,
    with_subjects,
)
from mailsift.plans import VERDICTS_TABLE
from mailsift.sources.folders import read_files
from mailsift.sources.scratch import stage
from mailsift.sources.snapshots import Snapshot, publish_table
from mailsift.sources.text_files import write_many_text_files

logger = logging.getLogger(__name__)

REJECTS_TABLE = "rejects"


@dataclass(frozen=True)
class MergeResult:
    """The merged model and the number of unusable files skipped.

    Each term's ``models`` column counts the source models that contained it.
    """

    model: WordModel
    unusable_models: int


@dataclass(frozen=True)
class RefreshResult:
    """The refreshed files, read back as ``model_id, model_text``, and the skipped file count."""

    files: DataFrame
    unusable_models: int
    # ``model_id, reason`` for each model that was not written because of numeric overflow.
    overflowing: DataFrame


def import_model_files(files: DataFrame, output_path: str) -> Snapshot:
    """Publish the usable models' terms and statistics, plus rejected input and the reasons."""
    parsed_df = model_files.parse_headers(files)
    usable_df = model_files.usable(parsed_df)
    return (
        Snapshot.blank(files.sparkSession, output_path)
        .put(TERMS_TABLE, model_files.model_terms(usable_df))
        .put(STATS_TABLE, usable_df.select("model_id", *STAT_COLUMNS))
        .put(REJECTS_TABLE, model_files.rejects(parsed_df))
        .publish()
    )


def merge_model_files(files: DataFrame, model_path: str) -> MergeResult:
    """Sum the counts of all usable models and save the result as a standard word model."""
    parsed_df = model_files.parse_headers(files)
    unusable_count = model_files.unusable(parsed_df).count()
    logger.info("%d unusable model files are left out of the merge", unusable_count)
    counts = model_files.merge_file_counts(model_files.usable(parsed_df))
    model = WordModel.from_counts(counts, path=model_path, require_both_classes=False)
    return MergeResult(model, unusable_count)


def classify_by_mailbox(
    inbox: DataFrame, mailboxes: DataFrame, files: DataFrame, output_path: str
) -> DataFrame:
    """Classify each message with the model assigned to its mailbox, and publish the verdicts."""
    messages = incoming_records(inbox).select("msg_id", "mailbox_id", "tokens")
    verdicts = score_by_mailbox(messages, mailboxes, files).drop("mailbox_id")
    return publish_table(verdicts, output_path, VERDICTS_TABLE)


def refresh_model_files(
    files: DataFrame,
    mailboxes: DataFrame,
    inbox: DataFrame,
    reports: DataFrame,
    output_path: str,
) -> RefreshResult:
    """Update each usable model with its mailboxes' user-labeled mail and write it as MODEL_ID.txt.

    Models with no new training tokens are skipped, and models that overflow the file format are
    reported instead of written. Each file depends only on the inputs and atomically replaces any
    previous version, so reruns do not double-count.
    """
    parsed_df = model_files.parse_headers(files)
    unusable_count = model_files.unusable(parsed_df).count()
    logger.info("%d unusable model files are left out of the refresh", unusable_count)
    messages = deduplicate_messages(
        with_subjects(inbox.select("msg_id", "mailbox_id", "raw"))
    )
    training_df = with_mailbox(
        join_user_labels(messages, reports), mailboxes, "model_id"
    )
    new_counts = stage(
        count_terms(explode_subjects(training_df), "model_id"), "learned"
    )
    ids_to_refresh = Lookup.measured(
        new_counts.select("model_id").distinct(), "model_id"
    )
    models_to_refresh = model_files.usable(ids_to_refresh.matching(parsed_df))
    lines, overflow_df = model_files.build_refreshed_lines(
        models_to_refresh, new_counts
    )
    for model_id, reason in overflow_df.toLocalIterator():
        logger.warning("model %d is not written: %s", model_id, reason)

    file_lines = lines.select(F.concat("model_id", F.lit(".txt")), "place", "line")
    written_df = read_files(write_many_text_files(file_lines, output_path), output_path)
    texts = written_df.selectExpr(
        "bigint(substring_index(file_path, '.', 1)) AS model_id", "raw"
    )
    refreshed_df = stage(texts.withColumnRenamed("raw", "model_text"), "refreshed")
    return RefreshResult(refreshed_df, unusable_count, overflow_df)
