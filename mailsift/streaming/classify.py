"""Classify streaming mail with a static model."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mailsift.functions.times import slot_start
from mailsift.functions.verdicts import folder_for
from mailsift.models.hashed import HashedModel
from mailsift.models.word import WordModel
from mailsift.operators.records import extract_first_subjects, build_incoming_records
from mailsift.plans import VERDICTS_TABLE
from mailsift.plans.routing import PARTITION_COLUMNS, filter_unrouted
from mailsift.sources.charsets import CharsetNames, Charsets
from mailsift.sources.folders import with_text
from mailsift.sources.listing import require_folder
from mailsift.sources.mail import MESSAGES_TABLE
from mailsift.sources.manifest import FILES_TABLE, IncrementalMessages
from mailsift.sources.scratch import scratch_scope
from mailsift.sources.snapshots import Snapshot
from mailsift.streaming.batches import (
    checkpoint_path,
    collect_distinct_dates,
    publish_batches,
)
from mailsift.streaming.listings import stream_folder_changes

HOURS_TABLE = "hours"

_HOURLY_COUNTS = {
    "spam_messages": "verdict = 'spam'",
    "ham_messages": "verdict = 'ham'",
    "unscored": "verdict IS NULL",
    "delayed": "received_at - sent_at > INTERVAL 1 HOUR",
}


def write_word_verdicts(
    model: WordModel, mail: DataFrame, output_path: str
) -> DataStreamWriter:
    """Append one verdict per distinct message to a table."""

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        verdicts = model.score(build_incoming_records(batch_df, model.compat))
        return snapshot.append(VERDICTS_TABLE, verdicts.drop("token_count"))

    return publish_batches(
        extract_first_subjects(mail, model.compat), output_path, process_batch
    )


def write_file_verdicts(
    model: WordModel,
    folder: str,
    output_path: str,
    max_batch_bytes: int = 64 << 30,
    charsets: CharsetNames = None,
) -> DataStreamWriter:
    """Watch a mail folder, and append one verdict for each new message file.

    Progress is tracked only by a manifest published with the verdicts: a file is new if its name is
    not in the manifest, regardless of its age. A backlog is published in batches of about
    ``max_batch_bytes``, so an interruption loses at most one batch of work. An existing output
    without a manifest is replaced.
    """
    spark = model.terms.sparkSession
    source_dir = require_folder(spark, folder)
    resolved_charsets = Charsets.of(charsets)

    def process_new_files(_signal_df: DataFrame, _batch_id: int) -> None:
        snapshot = Snapshot.latest(spark, output_path)
        if is_first_run := FILES_TABLE not in snapshot:
            snapshot = Snapshot.blank(spark, output_path)
        with scratch_scope(spark):
            pending = IncrementalMessages.find(snapshot, source_dir.path)
            backlog_bytes = pending.new.agg(F.zeroifnull(F.sum("size"))).first()[0]
            # Always publish on the first run, even with no files, so that readers find a table.
            num_batches = max(
                math.ceil(backlog_bytes / max_batch_bytes), int(is_first_run)
            )
            for batch in (
                pending.part(index, num_batches) for index in range(num_batches)
            ):
                mail = with_text(
                    batch.new.selectExpr("path", "file_path AS msg_id"),
                    resolved_charsets,
                )
                verdicts = model.classify(mail.select("msg_id", "raw"))
                verdicts = verdicts.withColumnRenamed("msg_id", "file_path")
                draft = batch.recorded_in(snapshot.append(VERDICTS_TABLE, verdicts))
                snapshot = draft.compact().publish()

    writer = stream_folder_changes(source_dir).writeStream
    return writer.option(
        "checkpointLocation", checkpoint_path(output_path)
    ).foreachBatch(process_new_files)


def deliver_with_hashed_model(
    model: HashedModel, mail: DataFrame, output_path: str
) -> DataStreamWriter:
    """Classify each distinct message and write it with its text, partitioned by ``folder`` and day.

    The query is stateless. Messages are deduplicated within each batch, and against the IDs already
    delivered for the dates in that batch.
    """

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        unrouted_df = filter_unrouted(
            batch_df, snapshot, collect_distinct_dates(batch_df, "received_on")
        )
        verdicts = model.classify(unrouted_df.selectExpr("*", "raw AS text"))
        routed_df = verdicts.withColumn("folder", folder_for("verdict")).hint(
            "rebalance", *PARTITION_COLUMNS
        )
        return snapshot.append(
            MESSAGES_TABLE,
            routed_df.withColumnRenamed("text", "raw"),
            PARTITION_COLUMNS,
        )

    mail_with_date = mail.withColumn("received_on", F.to_date("received_at"))
    return publish_batches(mail_with_date, output_path, process_batch)


def write_hourly_counts(
    model: WordModel, mail: DataFrame, output_path: str
) -> DataStreamWriter:
    """Upsert verdict counts per hour of receipt. Late messages update their original hour."""

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        hourly_counts = (
            model.score(build_incoming_records(batch_df, model.compat).drop("subject"))
            .groupBy(slot_start("received_at").alias("hour_start"))
            .agg(
                *(
                    F.expr(f"count_if({condition}) AS {name}")
                    for name, condition in _HOURLY_COUNTS.items()
                )
            )
        )
        if HOURS_TABLE in snapshot:
            hourly_counts = _add_stored_counts(
                hourly_counts, snapshot.table(HOURS_TABLE)
            )
        share_expr = (
            "try_divide(spam_messages, spam_messages + ham_messages) AS spam_share"
        )
        return snapshot.upsert(
            HOURS_TABLE, hourly_counts.selectExpr("*", share_expr), ["hour_start"]
        )

    messages = extract_first_subjects(
        mail.select("msg_id", "sent_at", "received_at", "raw"), model.compat
    )
    return publish_batches(messages, output_path, process_batch)


def _add_stored_counts(batch_counts: DataFrame, stored_counts: DataFrame) -> DataFrame:
    prior_counts = stored_counts.select(
        "hour_start", F.struct(*_HOURLY_COUNTS).alias("earlier")
    )
    sums = (f"{name} + ifnull(earlier.{name}, 0) AS {name}" for name in _HOURLY_COUNTS)
    return batch_counts.join(prior_counts, "hour_start", "left").selectExpr(
        "hour_start", *sums
    )
