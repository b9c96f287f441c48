"""Streaming mail classifier that updates its model incrementally from feedback reports.

All state lives in three tables published with the verdicts: the model's terms, a timestamped log
of term count changes, and a log of *facts* per message. A fact is a message's initial labeled
record, its delivery, or a report that was its latest when processed. Both logs are append-only.
Each micro-batch filters the stored facts to its own message IDs as they are read, then merges them
with the incoming facts using joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mailsift.functions.times import epoch_minutes
from mailsift.models.word import WordModel
from mailsift.models.word_history import score_as_of
from mailsift.models.word_updates import apply_count_deltas
from mailsift.operators.counting import merge_term_counts, count_terms
from mailsift.operators.feedback import (
    class_or_null,
    count_changes,
    filter_changed_labels,
)
from mailsift.operators.lookup import Lookup
from mailsift.operators.ordering import with_previous
from mailsift.operators.records import (
    with_first_subject,
    filter_labeled,
    explode_subjects,
    with_subjects,
)
from mailsift.plans import VERDICTS_TABLE
from mailsift.sources.scratch import stage
from mailsift.sources.snapshots import Snapshot
from mailsift.streaming.batches import publish_paired_batches

FACTS_TABLE = "facts"
CHANGES_TABLE = "count_changes"

_FACT_TYPES = {
    "filed": "struct<label: string, subjects: array<string>>",
    "delivery": "struct<received_at: timestamp_ntz, subjects: array<string>>",
    "report": "struct<reported_at: timestamp_ntz, report_id: bigint, label: string>",
}


def adaptive_filter(
    labeled: DataFrame, mail: DataFrame, reports: DataFrame, output_path: str
) -> DataStreamWriter:
    """Classify a stream of mail with a word model that learns from a stream of reports.

    On the first run, the model is trained on the ``labeled`` table. Each message is scored using
    only reports and mail with event times strictly before its receipt, so results for streams in
    event-time order do not depend on micro-batch boundaries. A report that precedes its message is
    deferred until the message arrives, and a later report supersedes an earlier one.

    A late message is scored with the model as of its event time. A late report updates the model
    but does not change verdicts already written. The output can be loaded as a word model at any
    time.
    """
    _initialize_output(labeled, output_path)
    parsed_mail = with_subjects(mail.select("msg_id", "received_at", "raw"))
    return publish_paired_batches(parsed_mail, reports, output_path, _step)


def _initialize_output(labeled: DataFrame, output_path: str) -> None:
    output = Snapshot.latest(labeled.sparkSession, output_path)
    if not output.version:
        initial_facts = _select_facts(
            with_subjects(labeled), filed=F.struct(class_or_null(), "subjects")
        )
        output = output.put(FACTS_TABLE, initial_facts)
        corpus = filter_labeled(output.table(FACTS_TABLE).select("filed.*"))
        apply_count_deltas(output, count_terms(explode_subjects(corpus))).publish()


def _step(output: Snapshot, mail: DataFrame, reports: DataFrame) -> Snapshot:
    deliveries = _select_facts(mail, delivery=F.struct("received_at", "subjects"))
    reports = _select_facts(
        reports, report=F.struct("reported_at", "report_id", class_or_null())
    )
    messages = stage(
        _merge_facts(output.table(FACTS_TABLE), deliveries.union(reports)), "messages"
    )

    label_changes = explode_subjects(_compute_label_changes(messages, reports))
    draft = output.append(CHANGES_TABLE, count_changes(label_changes, "time"))
    draft = apply_count_deltas(
        draft, stage(merge_term_counts(draft.last_write(CHANGES_TABLE)), "net-changes")
    )

    new_messages = with_first_subject(
        messages.filter("arrives").select("msg_id", "delivery.*")
    )
    model = WordModel.of_snapshot(draft)
    history = draft.table(CHANGES_TABLE)
    draft = draft.append(
        VERDICTS_TABLE, score_as_of(model, history, new_messages.drop("subjects"))
    )

    new_facts = _select_facts(
        messages,
        delivery=F.expr("IF(arrives, delivery, NULL)"),
        report=F.expr("IF(report <=> earlier_report, NULL, report)"),
    )
    return draft.append(
        FACTS_TABLE, new_facts.filter("delivery IS NOT NULL OR report IS NOT NULL")
    )


def _select_facts(df: DataFrame, **fact_exprs: Column) -> DataFrame:
    fact_cols = (
        fact_exprs.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in _FACT_TYPES.items()
    )
    return df.select("msg_id", *fact_cols)


def _merge_facts(existing_facts: DataFrame, batch_facts: DataFrame) -> DataFrame:
    """Merge stored and incoming facts into one row per batch message, tracking which are new."""
    msg_id_lookup = Lookup.measured(batch_facts.select("msg_id").distinct(), "msg_id")
    return (
        msg_id_lookup.matching(existing_facts)
        .withColumn("earlier", F.lit(True))
        .unionByName(batch_facts.withColumn("earlier", F.lit(False)))
        .groupBy("msg_id")
        .agg(
            F.expr("max(report) FILTER (WHERE earlier) AS earlier_report"),
            F.expr(
                "every(NOT earlier) FILTER (WHERE delivery IS NOT NULL) IS TRUE AS arrives"
            ),
            *(F.max(name).alias(name) for name in _FACT_TYPES),
        )
    )


def _compute_label_changes(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Return ``time, old_label, label, subjects`` per training label change of a known message."""
    reported_messages = messages.filter(
        "report IS NOT NULL AND (filed IS NOT NULL OR delivery IS NOT NULL)"
    )
    reported_messages = reported_messages.selectExpr(
        "msg_id",
        "earlier_report",
        "IF(filed IS NULL, delivery.subjects, filed.subjects) AS subjects",
        "IF(filed IS NULL, delivery.received_at, NULL) AS known_since",
        "CASE WHEN filed IS NULL AND arrives THEN NULL"
        " WHEN earlier_report IS NULL THEN filed.label ELSE earlier_report.label END AS learned",
    )
    # Replay the latest stored report too. This is a no-op unless it was waiting for its message.
    prior_reports = reported_messages.select("msg_id", "earlier_report").filter(
        "earlier_report IS NOT NULL"
    )
    report_events = reports.select("msg_id", "report").union(prior_reports).distinct()
    report_events = with_previous(
        report_events, "msg_id", epoch_minutes("report.reported_at"), "report"
    )
    return filter_changed_labels(
        Lookup.measured(reported_messages, "msg_id")
        .matching(report_events)
        .filter("(report < earlier_report) IS NOT TRUE")
        .selectExpr(
            "greatest(report.reported_at, known_since) AS time",
            "IF(previous IS NULL OR previous < earlier_report, learned, previous.label) old_label",
            "report.label AS label",
            "subjects",
        )
    )
