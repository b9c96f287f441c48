"""Incrementally sync a word model with its class folders, reading only changed files.

A manifest of every file's subjects is stored alongside the model's terms, so the counts of an
edited, moved or deleted file can be subtracted without its original text. The terms and manifest
are published together atomically, so an interrupted run changes neither.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import tokenize
from mailsift.models.word import WordModel
from mailsift.models.word_updates import apply_count_deltas
from mailsift.operators.counting import count_terms
from mailsift.operators.metrics import accuracy
from mailsift.operators.records import explode_subjects, with_subjects
from mailsift.sources.charsets import CharsetNames, Charsets
from mailsift.sources.mail import get_folder_labels
from mailsift.sources.manifest import (
    FILE_KEY,
    FILES_TABLE,
    KEPT,
    REMOVED,
    detect_folder_changes,
)
from mailsift.sources.scratch import stage
from mailsift.sources.snapshots import DELETED_COLUMN, Snapshot
from mailsift.sources.tables import create_small_df

logger = logging.getLogger(__name__)

_MANIFEST_SCHEMA = (
    "file_path string, label string, size bigint, stamp bigint, digest string, "
    "subjects array<string>"
)


@dataclass(frozen=True)
class SyncResult:
    """The synced model, its training accuracy and the per-file outcomes."""

    model: WordModel
    # Training accuracy as a fraction; None if the model is missing a class.
    accuracy: float | None
    # ``file_path, label, outcome, token_count`` for each file in this run or the previous one.
    files: DataFrame


def sync_word_model(
    spark: SparkSession,
    model_path: str,
    ham_folder: str,
    spam_folder: str,
    charsets: CharsetNames = None,
) -> SyncResult:
    """Update the model at ``model_path`` to match a full rebuild from the two folders.

    Nothing is published if there are no changes. The model is rebuilt from scratch if it has no
    manifest or was built with different charsets. It may temporarily be missing a class, but
    cannot be loaded for classification until it has both.
    """
    labels = get_folder_labels(ham_folder, spam_folder)
    charset_config = Charsets.of(charsets)
    snapshot = Snapshot.latest(spark, model_path)
    if FILES_TABLE in snapshot and snapshot.info.get("charsets") == list(
        charset_config.names
    ):
        manifest = snapshot.table(FILES_TABLE)
    else:
        snapshot = Snapshot.blank(spark, model_path)
        manifest = create_small_df(spark, [], _MANIFEST_SCHEMA)

    changes = stage(
        with_subjects(detect_folder_changes(manifest, labels, charset_config)),
        "file-changes",
    )
    if FILES_TABLE not in snapshot or not changes.isEmpty():
        entries = changes.select(
            *manifest.columns, (F.col("outcome") == REMOVED).alias(DELETED_COLUMN)
        )
        draft = apply_count_deltas(
            snapshot.upsert(FILES_TABLE, entries, FILE_KEY),
            _compute_count_deltas(changes),
        )
        metadata = {
            "charsets": list(charset_config.names),
            "accuracy": _training_accuracy(draft),
        }
        snapshot = draft.with_info(**metadata).publish()

    logger.info(
        "%s is up to date; training accuracy %s", model_path, snapshot.info["accuracy"]
    )
    files = _get_file_outcomes(snapshot.table(FILES_TABLE), changes)
    return SyncResult(WordModel.of_snapshot(snapshot), snapshot.info["accuracy"], files)


def _compute_count_deltas(changes: DataFrame) -> DataFrame:
    """Compute term count deltas that subtract the files' old subjects and add their new ones."""
    versions = changes.selectExpr(
        "label", "stack(2, -1, old.subjects, 1, subjects) AS (weight, subjects)"
    )
    deltas = count_terms(explode_subjects(versions), weight="weight")
    return stage(deltas.filter("spam_count != 0 OR ham_count != 0"), "count-changes")


def _training_accuracy(draft: Snapshot) -> float | None:
    model = WordModel.of_snapshot(draft)
    if not model.stats.has_both_classes:
        return None
    messages = draft.table(FILES_TABLE).selectExpr(
        "file_path AS msg_id", "label", "subjects"
    )
    return accuracy(model.score_training_records(explode_subjects(messages)))


def _get_file_outcomes(manifest: DataFrame, changes: DataFrame) -> DataFrame:
    token_count = F.size(
        F.flatten(F.transform(F.coalesce("subjects", F.array()), tokenize))
    )
    return manifest.join(
        changes.select(*FILE_KEY, "outcome"), list(FILE_KEY), "full"
    ).select(
        *FILE_KEY,
        F.coalesce("outcome", F.lit(KEPT)).alias("outcome"),
        token_count.cast("bigint").alias("token_count"),
    )
