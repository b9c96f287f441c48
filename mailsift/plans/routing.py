"""Resumable backfill that partitions stored mail by verdict and date."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.verdicts import folder_for
from mailsift.models.word import WordModel
from mailsift.operators.records import deduplicate_messages, incoming_records
from mailsift.sources.mail import MESSAGES_TABLE
from mailsift.sources.scratch import scratch_scope
from mailsift.sources.snapshots import Snapshot

logger = logging.getLogger(__name__)

PARTITION_COLUMNS = ("folder", "received_on")


def route_mail(
    model: WordModel,
    inbox: DataFrame,
    output_path: str,
    days_per_step: int = 14,
    max_steps: int | None = None,
    last_day: date | None = None,
) -> list[date]:
    """Write each distinct message unchanged, partitioned by ``folder`` and ``received_on``.

    Days through ``last_day`` are processed in batches, oldest first. Each batch is published with
    a checksum of the message IDs for each completed day. A rerun skips those days and reprocesses
    any interrupted batch. If a completed day has late-arriving mail, the job logs a warning and
    appends only the new messages. ``max_steps`` limits the number of batches per run. Returns the
    days processed by this run.
    """
    spark = inbox.sparkSession
    snapshot = Snapshot.latest(spark, output_path)
    completed_days = finished_days(snapshot)
    checksums = snapshot.info.get("checksums", {})
    dated_df = inbox.withColumn("received_on", F.to_date("received_at"))
    if last_day:
        dated_df = dated_df.filter(F.col("received_on") <= last_day)
    input_checksums = dict(
        dated_df.groupBy("received_on").agg(F.sum(F.hash("msg_id"))).collect()
    )
    pending_days = sorted(
        day
        for day in input_checksums
        if checksums.get(day.isoformat()) != input_checksums[day]
    )
    if late_days := sorted(completed_days.intersection(pending_days)):
        logger.warning(
            "mail has arrived for finished days: %s", ", ".join(map(str, late_days))
        )
    batches = list(batched(pending_days, days_per_step))
    if not batches and MESSAGES_TABLE not in snapshot:
        # Publish an empty table when there is no mail, so downstream readers still find one.
        snapshot.put(
            MESSAGES_TABLE, _with_folder(model, dated_df), PARTITION_COLUMNS
        ).publish()

    routed_days: list[date] = []
    for days in batches[:max_steps]:
        # The range predicate is redundant with ``isin``, but Spark can push it down to the scan.
        in_batch = F.col("received_on").between(days[0], days[-1]) & F.col(
            "received_on"
        ).isin(*days)
        with scratch_scope(spark):
            mail = filter_unrouted(
                dated_df.filter(in_batch), snapshot, completed_days.intersection(days)
            )
            snapshot = snapshot.append(
                MESSAGES_TABLE, _with_folder(model, mail), PARTITION_COLUMNS
            )
        routed_days += days
        checksums = checksums | {day.isoformat(): input_checksums[day] for day in days}
        checkpoint_days = sorted(
            day.isoformat() for day in completed_days.union(routed_days)
        )
        snapshot = snapshot.with_info(
            finished_days=checkpoint_days, checksums=checksums
        ).publish()
        logger.info("filed %d of %d pending days", len(routed_days), len(pending_days))
    return routed_days


def finished_days(snapshot: Snapshot) -> set[date]:
    """Return the days that ``route_mail`` has marked as completed in the snapshot."""
    return set(map(date.fromisoformat, snapshot.info.get("finished_days", [])))


def filter_unrouted(
    mail: DataFrame, snapshot: Snapshot, days: Collection[date]
) -> DataFrame:
    """Filter out messages that ``snapshot`` already contains for the given days.

    Duplicate deliveries have the same received timestamp, so no other days need to be scanned.
    """
    if not days or MESSAGES_TABLE not in snapshot:
        return mail
    routed_df = snapshot.table(MESSAGES_TABLE).filter(F.col("received_on").isin(*days))
    return deduplicate_messages(mail).join(routed_df, "msg_id", "left_anti")


def _with_folder(model: WordModel, mail: DataFrame) -> DataFrame:
    # Score separately to keep message text out of the scoring shuffles. Both sides of the join
    # end up partitioned by msg_id.
    verdicts = model.score(
        incoming_records(mail, model.compat).select("msg_id", "tokens")
    )
    folders = verdicts.select("msg_id", folder_for("verdict").alias("folder"))
    routed_df = deduplicate_messages(mail).join(folders.hint("merge"), "msg_id")
    # Rebalance to write a few well-sized files per partition and to split skewed days.
    return routed_df.hint("rebalance", *PARTITION_COLUMNS)
