"""Incrementally update models and training data from a stream of labeled mail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mailsift.models.word_updates import apply_count_deltas
from mailsift.operators.counting import count_terms
from mailsift.operators.records import (
    extract_cleaned_subjects,
    resolve_label_conflict,
    build_training_records,
)
from mailsift.plans.hashed import SUBJECTS_TABLE
from mailsift.sources.scratch import stage
from mailsift.sources.snapshots import Snapshot
from mailsift.streaming.batches import publish_batches


def train_word_model_incrementally(
    labeled_df: DataFrame, model_path: str
) -> DataStreamWriter:
    """Update a saved word model with each batch of labeled mail, creating the model if needed.

    The model is the job's only state, and can be loaded for classification at any time.
    """

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        return apply_count_deltas(
            snapshot, stage(count_terms(batch_df), "count-changes")
        )

    return publish_batches(
        build_training_records(labeled_df.select("label", "raw")),
        model_path,
        process_batch,
    )


def upsert_distinct_subjects(
    labeled_df: DataFrame, output_path: str
) -> DataStreamWriter:
    """Upsert distinct cleaned subjects into a table. A subject is ham if any ham message has it."""
    subjects = (
        extract_cleaned_subjects(labeled_df.select("label", "received_at", "raw"))
        .groupBy("subject")
        .agg(
            resolve_label_conflict(),
            F.expr("count(*) AS messages"),
            F.expr("min(received_at) AS first_seen"),
            F.expr("max(received_at) AS last_seen"),
        )
    )

    def process_batch(snapshot: Snapshot, updates_df: DataFrame) -> Snapshot:
        return snapshot.upsert(SUBJECTS_TABLE, updates_df, ["subject"])

    return publish_batches(subjects, output_path, process_batch).outputMode("update")
