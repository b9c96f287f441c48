"""Tests for the adaptive filter, which learns incrementally from reports. All mail is synthetic."""

from __future__ import annotations

from functools import cache

import pytest
from pyspark.errors import StreamingQueryException

from mailsift import WordModel, read_published
from mailsift.plans import VERDICTS_TABLE
from mailsift.queries import streams
from mailsift.session import changed_settings
from mailsift.sources.snapshots import Snapshot
from mailsift.streaming.adaptive import adaptive_filter
from mailsift.streaming.batches import run_available_now
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.mail import timestamp_at, frame, make_labeled_rows, read_rows
from tests.test_queries_against_sql import STRESS_SETTINGS
from tests.test_streaming import LandingZone, delivery, corrupt_files

TABLES = ("labeled_mail", "inbox_mail", "mail_reports")


def compute_retrained_verdicts(labeled, inbox, reports, messages) -> set[tuple]:
    """Score each message with a model retrained from scratch as of its ``received_at`` time."""

    @cache
    def train_model_before(cutoff) -> plain.WordModel:
        prior_inbox = [row for row in inbox if row["received_at"] < cutoff]
        prior_reports = [row for row in reports if row["reported_at"] < cutoff]
        return plain.WordModel(
            plain.build_merged_corpus(labeled, prior_inbox, prior_reports).values()
        )

    models = ((row, train_model_before(row["received_at"])) for row in messages)
    return {
        (row["msg_id"], len(model.vocabulary), *model.score(row["raw"]))
        for row, model in models
    }


def test_verdicts_match_point_in_time_retraining(spark, sample_dir):
    labeled, inbox, reports = (read_rows(sample_dir, name) for name in TABLES)
    actual = {
        row.msg_id: row
        for row in streams.stream_adaptive_filter(spark, sample_dir).collect()
    }
    assert actual.keys() == {row["msg_id"] for row in inbox}
    expected = compute_retrained_verdicts(labeled, inbox, reports, inbox[::100])
    assert_same_rows([actual[row[0]] for row in expected], expected)


def test_events_with_same_timestamp_can_span_batches(spark, awkward_dir, tmp_path):
    labeled, inbox, reports = (read_rows(awkward_dir, name) for name in TABLES)
    events = sorted(
        [*reports, *inbox], key=lambda row: row.get("received_at") or row["reported_at"]
    )
    split_points = [
        n
        for n, row in enumerate(events)
        if row.get("received_at") == timestamp_at(days=6, hours=1)
    ]
    inbox_zone, reports_zone = (
        LandingZone(spark, tmp_path, name) for name in TABLES[1:]
    )
    labeled_df = frame(spark, TABLES[0], (row.values() for row in labeled))
    output = f"{tmp_path}/output"
    job = adaptive_filter(labeled_df, inbox_zone.stream, reports_zone.stream, output)
    batches = events[: split_points[1]], events[split_points[1] :] + events[:9]
    for batch, settings in zip(batches, ({}, STRESS_SETTINGS)):
        inbox_zone.receive(*(tuple(row.values()) for row in batch if "raw" in row))
        reports_zone.receive(
            *(tuple(row.values()) for row in batch if "raw" not in row)
        )
        with changed_settings(spark, settings):
            run_available_now(job)

    verdicts = read_published(spark, output, VERDICTS_TABLE)
    actual = verdicts.select("msg_id", "vocab_size", "log_spam", "log_ham", "verdict")
    assert_same_rows(actual, compute_retrained_verdicts(labeled, inbox, reports, inbox))
    expected_model = plain.WordModel(
        plain.build_merged_corpus(labeled, inbox, reports).values()
    )
    assert_same_rows(WordModel.load(spark, output).terms, expected_model.rows())
    assert WordModel.load(spark, output).stats.vocab_size == len(
        expected_model.vocabulary
    )


def test_pending_report_survives_crashes_and_processed_mail_is_not_reread(
    spark, tmp_path, crash_on_publish
):
    labeled_df = frame(spark, TABLES[0], make_labeled_rows([("ham", "notes")]))
    output = tmp_path / "out"
    inbox_zone, reports_zone = (
        LandingZone(spark, tmp_path, name) for name in TABLES[1:]
    )
    job = adaptive_filter(
        labeled_df, inbox_zone.stream, reports_zone.stream, str(output)
    )
    reports_zone.receive((1, 101, "spam", timestamp_at(hours=1)))
    crash_on_publish()
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_available_now(job)
    run_available_now(job)

    inbox_zone.receive(
        delivery(101, "lottery", hours=2), delivery(102, "lottery", hours=3)
    )
    crash_on_publish(after=True)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_available_now(job)
    run_available_now(job)
    verdicts = read_published(spark, str(output), VERDICTS_TABLE)
    actual = verdicts.select("msg_id", "vocab_size", "verdict")
    assert_same_rows(actual, [(101, 1, None), (102, 2, "spam")])

    for folder in ("inbox_mail", "out/verdicts-*"):
        corrupt_files(tmp_path, f"{folder}/*.parquet")
    reports_zone.receive(
        (2, 101, None, timestamp_at(hours=4)), (3, 102, "ham", timestamp_at(hours=4))
    )
    reports_zone.receive(
        (4, 1, "spam", timestamp_at(hours=4)), (0, 101, "ham", timestamp_at())
    )
    inbox_zone.receive(
        delivery(103, "lottery", hours=5), delivery(104, "lottery", hours=2.5)
    )
    run_available_now(job)
    latest_verdicts = Snapshot.latest(spark, str(output)).last_write(VERDICTS_TABLE)
    assert_same_rows(
        latest_verdicts.select("msg_id", "verdict"), [(103, "ham"), (104, "spam")]
    )
    assert_same_rows(
        WordModel.load(spark, str(output)).terms, [("lottery", 0, 1), ("notes", 1, 0)]
    )
