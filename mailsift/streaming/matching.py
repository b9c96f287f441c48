"""Join user reports to message verdicts as both streams arrive.

Either side may arrive first and be arbitrarily late. A stream-stream join would therefore keep
every message in state indefinitely and send all reports for one message to a single task.
Instead, both sides are appended to tables partitioned by day, and each micro-batch reads only
the partitions that can match its rows.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mailsift.models.word import WordModel
from mailsift.operators.copies import deduplicate
from mailsift.operators.lookup import Lookup, TableSize
from mailsift.operators.records import (
    extract_first_subjects,
    filter_labeled,
    build_incoming_records,
)
from mailsift.plans import VERDICTS_TABLE
from mailsift.sources.scratch import stage
from mailsift.sources.snapshots import Snapshot
from mailsift.streaming.batches import collect_distinct_dates, publish_paired_batches

MATCHES_TABLE = "matches"
REPORTS_TABLE = "reports"

_OUTCOME_EXPR = """CASE WHEN verdict IS NULL THEN 'unscored'
                   WHEN verdict = label THEN 'agreed'
                   WHEN label = 'spam' THEN 'missed_spam'
                   ELSE 'lost_ham' END"""


def write_report_outcomes(
    model: WordModel,
    mail: DataFrame,
    reports: DataFrame,
    output_path: str,
    within_hours: int = 72,
) -> DataStreamWriter:
    """Append an ``outcome`` row for each ham or spam report made ``within_hours`` of receipt."""
    window_days = math.ceil(within_hours / 24)

    def join_verdicts(reports_df: DataFrame, verdicts: DataFrame) -> DataFrame:
        joined = Lookup.measured(verdicts.drop("day"), "msg_id").attach(reports_df)
        window_end = f"received_at + INTERVAL {within_hours:d} HOURS"
        return joined.filter(
            f"reported_at BETWEEN received_at AND {window_end}"
        ).selectExpr(
            "report_id",
            "msg_id",
            "label",
            "verdict",
            "bigint(reported_at - received_at) AS delay_seconds",
            f"{_OUTCOME_EXPR} AS outcome",
        )

    def process_batch(
        previous: Snapshot, new_mail: DataFrame, new_reports: DataFrame
    ) -> Snapshot:
        scored = model.score(
            build_incoming_records(new_mail, model.compat).drop("subject")
        )
        verdicts = scored.select("msg_id", "received_at", "day", "verdict")
        updated = _append_by_day(previous, VERDICTS_TABLE, verdicts)
        reported = _find_matching_rows(
            updated.table(VERDICTS_TABLE), new_reports, range(-window_days, 1)
        )
        matches = join_verdicts(new_reports, stage(reported, "reported-mail"))
        if REPORTS_TABLE in previous:
            prior_reports = _filter_nearby_partitions(
                previous.table(REPORTS_TABLE), new_mail, range(window_days + 1)
            )
            matches = matches.unionByName(
                join_verdicts(prior_reports, updated.last_write(VERDICTS_TABLE))
            )
        return _append_by_day(updated, REPORTS_TABLE, new_reports).append(
            MATCHES_TABLE, matches
        )

    dated_mail = mail.select(
        "msg_id", "received_at", F.to_date("received_at").alias("day"), "raw"
    )
    dated_reports = filter_labeled(reports).withColumn("day", F.to_date("reported_at"))
    messages = extract_first_subjects(dated_mail, model.compat)
    distinct_reports = deduplicate(dated_reports, "report_id")
    return publish_paired_batches(
        messages, distinct_reports, output_path, process_batch
    )


def _append_by_day(snapshot: Snapshot, table: str, df: DataFrame) -> Snapshot:
    return snapshot.append(table, df.hint("rebalance", "day"), ["day"])


def _filter_nearby_partitions(
    stored_df: DataFrame, batch_df: DataFrame, day_offsets: range
) -> DataFrame:
    """Prune a stored table to the partitions at the given offsets from any ``day`` in the batch."""
    days = {
        day + timedelta(offset)
        for day in collect_distinct_dates(batch_df, "day")
        for offset in day_offsets
    }
    return stored_df.filter(F.col("day").isin(*days))


def _find_matching_rows(
    stored_df: DataFrame, batch_df: DataFrame, day_offsets: range
) -> DataFrame:
    """Semi-join the result of ``_filter_nearby_partitions`` to the batch on ``msg_id``."""
    id_lookup = Lookup(
        batch_df.select("msg_id").distinct(), ["msg_id"], TableSize(batch_df.count())
    )
    return id_lookup.matching(
        _filter_nearby_partitions(stored_df, batch_df, day_offsets)
    )
