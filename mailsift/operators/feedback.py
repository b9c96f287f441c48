"""Apply user spam and ham reports to message labels.

A message's latest report, ordered by ``reported_at`` and then ``report_id``, determines its
label. If that report is neither ham nor spam, the label is withdrawn and set to null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.labels import CLASSES
from mailsift.operators.counting import count_terms
from mailsift.operators.lookup import Lookup
from mailsift.sources.scratch import stage
from mailsift.sources.snapshots import Snapshot

APPLIED_REPORTS = "applied_reports"
UNMATCHED_REPORTS = "unmatched_reports"

_REPORT_COLUMNS = ("msg_id", "reported_at", "report_id", "label")


def class_or_null() -> Column:
    """Return ``label`` if it is exactly ham or spam, otherwise null."""
    label = F.col("label")
    return F.when(label.isin(*CLASSES), label)


def last_reports(reports: DataFrame, *by: str) -> DataFrame:
    """Return the latest report for each message and ``by`` group."""
    latest = F.max(F.struct("reported_at", "report_id", class_or_null().alias("label")))
    return (
        reports.groupBy("msg_id", *by)
        .agg(latest.alias("last"))
        .select("msg_id", *by, "last.*")
    )


def with_reported_label(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the latest user-reported ``label``, or null, to deduplicated messages."""
    return messages.join(
        last_reports(reports).select("msg_id", "label"), "msg_id", "left"
    )


def join_user_labels(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the latest reported ``label`` to deduplicated messages, keeping only ham and spam."""
    return with_reported_label(messages, reports).filter("label IS NOT NULL")


@dataclass(frozen=True)
class KnownMail:
    """Messages that can be reported. ``labeled`` takes precedence if an id is in both tables.

    Label changes are resolved using ids only. The ``content`` column is fetched afterwards, and
    only for messages whose label changes.
    """

    labeled: DataFrame
    inbox: DataFrame
    content: str

    def filed_labels(self, reported_ids: DataFrame) -> DataFrame:
        """Return ``msg_id, filed, filed_label`` for known messages in the unique ``reported_ids``.

        ``filed_label`` is the message's training label before any report is applied.
        """
        labeled_ids = self.labeled.select("msg_id", F.lit(True), class_or_null())
        known_ids = labeled_ids.union(self.inbox.selectExpr("msg_id", "false", "NULL"))
        return (
            Lookup.measured(reported_ids.select("msg_id"), "msg_id")
            .matching(known_ids.toDF("msg_id", "filed", "filed_label"))
            .groupBy("msg_id")
            .agg(
                F.max("filed").alias("filed"), F.max("filed_label").alias("filed_label")
            )
        )

    def with_content(self, changes: DataFrame) -> DataFrame:
        """Join the content to materialized rows with a unique ``msg_id`` and a ``filed`` flag."""
        lookup = Lookup.measured(changes, "msg_id")
        labeled = lookup.matching(self.labeled.select("msg_id", self.content)).filter(
            "filed"
        )
        inbox = lookup.matching(self.inbox.select("msg_id", self.content)).filter(
            "NOT filed"
        )
        return labeled.unionByName(inbox.dropDuplicates(["msg_id"]))


def apply_reports(
    snapshot: Snapshot, mail: KnownMail, reports: DataFrame
) -> tuple[Snapshot, DataFrame]:
    """Compute the label changes from ``reports`` not yet applied to ``snapshot``.

    Returns a draft snapshot that records the reports, and the messages whose label changes, with
    their content, ``filed_label``, ``old_label`` and ``label``. The caller applies the changes
    to the draft and publishes both together, so no report is applied twice.
    The latest report for each unknown message is saved and retried on the next run.
    """
    reports = reports.select(*_REPORT_COLUMNS)
    if UNMATCHED_REPORTS in snapshot:
        reports = reports.unionByName(snapshot.table(UNMATCHED_REPORTS))
    pending = stage(
        _filter_unapplied_reports(last_reports(reports), snapshot), "fresh-reports"
    )

    reported = pending.join(mail.filed_labels(pending), "msg_id", "left")
    old_label = F.expr("IF(applied IS NULL, filed_label, applied.label)")
    reported = stage(
        reported.withColumn("old_label", old_label).drop("applied"), "reported-ids"
    )
    matched = reported.filter("filed IS NOT NULL")
    unmatched = reported.filter("filed IS NULL")

    draft = snapshot.upsert(
        APPLIED_REPORTS, matched.select(*_REPORT_COLUMNS), ["msg_id"]
    )
    draft = draft.put(UNMATCHED_REPORTS, unmatched.select(*_REPORT_COLUMNS))
    return draft, mail.with_content(
        filter_changed_labels(matched).drop("reported_at", "report_id")
    )


def daily_label_changes(mail: KnownMail, reports: DataFrame, day_col: str) -> DataFrame:
    """Return one row per known message and day on which its label changes from ``old_label``."""
    # At most one row per message and day remains, so heavily reported messages cause no skew.
    daily = stage(
        last_reports(reports.withColumn(day_col, F.to_date("reported_at")), day_col),
        "reports",
    )
    known_ids = stage(
        mail.filed_labels(daily.select("msg_id").distinct()), "reported-ids"
    )
    window = Window.partitionBy("msg_id").orderBy(day_col)
    old_label = F.when(
        F.row_number().over(window) == 1, F.col("filed_label")
    ).otherwise(F.lag("label").over(window))
    reported = daily.join(mail.with_content(known_ids), "msg_id")
    return filter_changed_labels(reported.withColumn("old_label", old_label))


def filter_changed_labels(df: DataFrame) -> DataFrame:
    """Keep rows whose ``label`` differs from ``old_label``, using a null-safe comparison."""
    return df.filter("label IS DISTINCT FROM old_label")


def count_changes(records: DataFrame, *by: str, weight: str = "1") -> DataFrame:
    """Compute term count deltas that subtract records from ``old_label`` and add to ``label``."""
    deltas = records.selectExpr(
        *by,
        "tokens",
        f"stack(2, old_label, -{weight}, label, {weight}) AS (label, weight)",
    )
    return count_terms(deltas.filter("label IS NOT NULL"), *by, weight="weight")


def _filter_unapplied_reports(latest: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Keep reports whose message has an older ``applied`` report, or none at all."""
    report = F.struct("reported_at", "report_id", "label")
    applied = (
        snapshot.table(APPLIED_REPORTS)
        if APPLIED_REPORTS in snapshot
        else latest.limit(0)
    )
    joined = latest.join(
        applied.select("msg_id", report.alias("applied")), "msg_id", "left"
    )
    return joined.filter(F.isnull("applied") | (report > F.col("applied")))
