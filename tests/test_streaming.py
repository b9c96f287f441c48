"""Tests for crash recovery, late data and deduplication in the streaming jobs."""

from __future__ import annotations

from collections import Counter
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from mailsift import HashedModel, WordModel, read_published
from mailsift.operators.records import extract_distinct_subjects, build_training_records
from mailsift.plans import VERDICTS_TABLE
from mailsift.queries import streams
from mailsift.sources.mail import MESSAGES_TABLE
from mailsift.sources.snapshots import MERGE_FAN_IN, Snapshot
from mailsift.streaming import classify, learning, matching
from mailsift.streaming.batches import (
    checkpoint_path,
    publish_batches,
    read_stream,
    run_available_now,
)
from mailsift.streaming.replay import TableFeed, replay
from tests.support.compare import assert_same_rows
from tests.support.mail import (
    timestamp_at,
    frame,
    make_inbox_rows,
    make_labeled_rows,
    message,
    write_data_dir,
    write_rows,
)


class LandingZone:
    """An input directory that serves as a streaming file source for one table."""

    def __init__(self, spark, root: Path, table: str, **options: str):
        self._folder = root / table
        self._table = table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_stream(spark, str(self._folder), table, **options)

    def receive(self, *rows: tuple) -> None:
        write_rows(self._folder / f"{next(self._numbers)}.parquet", self._table, rows)


@pytest.fixture(scope="module")
def model(spark) -> WordModel:
    return WordModel.fit(
        build_training_records(frame(spark, "labeled_mail", make_labeled_rows()))
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def delivery(msg_id: int, subject: str, **time_offset: float) -> tuple:
    return msg_id, 1, None, timestamp_at(**time_offset), message(subject)


def corrupt_files(directory: Path, pattern: str) -> None:
    """Corrupt the test files matching ``pattern`` so that any attempt to read them fails."""
    assert [file.write_bytes(b"not Parquet") for file in directory.glob(pattern)]


@pytest.mark.parametrize(
    "after", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_verdicts_are_written_exactly_once_after_crash(
    spark, tmp_path, output, model, crash_on_publish, after
):
    inbox = LandingZone(spark, tmp_path, "inbox_mail")
    job = classify.write_word_verdicts(model, inbox.stream, output)
    first, second, third = make_inbox_rows("win", "notes", "cash")
    inbox.receive(first, first)
    run_available_now(job)

    inbox.receive(second, first)
    crash_on_publish(after)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_available_now(job)
    inbox.receive(third, second)
    run_available_now(job)

    verdicts_df = read_published(spark, output, VERDICTS_TABLE).select(
        "msg_id", "verdict"
    )
    assert_same_rows(verdicts_df, [(101, "spam"), (102, "ham"), (103, "spam")])


def test_incremental_training_from_scratch_does_not_double_count_batches(
    spark, tmp_path, output, model, crash_on_publish
):
    labeled = LandingZone(spark, tmp_path, "labeled_mail", maxFilesPerTrigger="1")
    job = learning.train_word_model_incrementally(labeled.stream, output)
    labeled.receive((0, "unsure", None, timestamp_at(), message("no record")))
    run_available_now(job)
    labeled.receive()
    for row in make_labeled_rows():
        labeled.receive(row)
    for _ in range(3):
        crash_on_publish(after=True)
        with pytest.raises(StreamingQueryException):
            run_available_now(job)
    run_available_now(job)

    incremental_model = WordModel.load(spark, output)
    assert incremental_model.stats == model.stats
    assert_same_rows(incremental_model.terms, model.terms)
    assert len(Snapshot.latest(spark, output).folders("terms")) < MERGE_FAN_IN


def test_late_message_updates_only_its_hourly_window(spark, tmp_path, output, model):
    inbox = LandingZone(spark, tmp_path, "inbox_mail")
    job = classify.write_hourly_counts(model, inbox.stream, output)
    inbox.receive(delivery(1, "win", minutes=59), delivery(2, "win", days=400))
    run_available_now(job)
    inbox.receive(delivery(3, "notes", minutes=0), delivery(1, "win", minutes=59))
    run_available_now(job)

    published = Snapshot.latest(spark, output)
    hourly_df = published.table(classify.HOURS_TABLE).select("hour_start", "spam_share")
    assert_same_rows(hourly_df, [(timestamp_at(), 0.5), (timestamp_at(days=400), 1.0)])
    assert published.last_write(classify.HOURS_TABLE).count() == 1


def test_reports_match_once_regardless_of_arrival_order(spark, tmp_path, output, model):
    inbox, reports = (
        LandingZone(spark, tmp_path, name) for name in ("inbox_mail", "mail_reports")
    )
    job = matching.write_report_outcomes(model, inbox.stream, reports.stream, output)
    early_report = (1, 10, "ham", timestamp_at(hours=23 + 72))
    reports.receive(
        early_report, (2, 10, "ham", timestamp_at(hours=23 + 72, microseconds=1))
    )
    run_available_now(job)
    inbox.receive(delivery(10, "win", hours=23), delivery(11, "notes", days=90))
    run_available_now(job)
    reports.receive(
        early_report,
        (3, 10, "spam", timestamp_at(hours=23, seconds=1.9)),
        (4, 10, "spam", timestamp_at()),
    )
    run_available_now(job)

    matches_df = read_published(spark, output, matching.MATCHES_TABLE)
    assert_same_rows(
        matches_df.select("report_id", "delay_seconds", "outcome"),
        [(1, 72 * 3600, "lost_ham"), (3, 1, "agreed")],
    )


def test_late_report_join_prunes_unrelated_date_partitions(
    spark, tmp_path, output, model
):
    inbox, reports = (
        LandingZone(spark, tmp_path, name) for name in ("inbox_mail", "mail_reports")
    )
    job = matching.write_report_outcomes(model, inbox.stream, reports.stream, output)
    inbox.receive(*(delivery(day, "win", days=day) for day in (0, 50, 100)))
    run_available_now(job)

    corrupt_files(tmp_path, f"output/*/day={timestamp_at(days=50).date()}/*.parquet")
    reports.receive(*((day, day, "spam", timestamp_at(days=day)) for day in (0, 100)))
    run_available_now(job)
    assert read_published(spark, output, matching.MATCHES_TABLE).count() == 2


def test_delivery_deduplicates_without_state_store_and_prunes_partitions(
    spark, tmp_path, output
):
    hashed_model = HashedModel.fit(
        extract_distinct_subjects(frame(spark, "labeled_mail", make_labeled_rows()))
    )
    inbox = LandingZone(spark, tmp_path, "inbox_mail")
    job = classify.deliver_with_hashed_model(hashed_model, inbox.stream, output)
    old_row = delivery(1, "notes")
    duplicate_row = delivery(2, "win", days=9)
    new_row = delivery(3, "x", days=9)
    inbox.receive(old_row, *[duplicate_row] * 5000)
    run_available_now(job)

    corrupt_files(tmp_path, f"output/*/*/received_on={timestamp_at().date()}/*.parquet")
    inbox.receive(duplicate_row, new_row)
    run_available_now(job)
    delivered_df = read_published(spark, output, MESSAGES_TABLE)
    delivered_df = delivered_df.filter(delivered_df.received_on > timestamp_at().date())
    assert_same_rows(
        delivered_df.select("msg_id", "raw"), [(2, duplicate_row[-1]), (3, new_row[-1])]
    )
    assert not Path(checkpoint_path(output), "state").exists()


def test_file_backlog_is_published_in_bounded_batches(
    spark, tmp_path, output, model, crash_on_publish
):
    (tmp_path / "inbox").mkdir()
    total_bytes = sum(
        (tmp_path / "inbox" / f"{n}.eml").write_text(message("win")) for n in range(30)
    )
    job = classify.write_file_verdicts(
        model, str(tmp_path / "inbox"), output, max_batch_bytes=total_bytes // 3
    )
    crash_on_publish(after=True)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_available_now(job)
    assert 0 < read_published(spark, output, VERDICTS_TABLE).count() < 20
    run_available_now(job)
    paths_df = read_published(spark, output, VERDICTS_TABLE).select("file_path")
    assert_same_rows(paths_df, [(f"inbox/{n}.eml",) for n in range(30)])
    checkpoint_files = (
        file for file in Path(checkpoint_path(output)).rglob("*") if file.is_file()
    )
    assert not any(b".eml" in file.read_bytes() for file in checkpoint_files)


def test_replay_runs_multiple_batches_before_and_after_restart(spark, output):
    feed = TableFeed(spark.range(99, numPartitions=1), waves=4)
    run_ids = []

    def process_batch(snapshot: Snapshot, batch_df) -> Snapshot:
        run_ids.append(spark.streams.active[0].runId)
        return snapshot.append("numbers", batch_df)

    replay(spark, publish_batches(feed.stream, output, process_batch), feed)
    assert list(Counter(run_ids).values()) == [2, 2]
    assert_same_rows(read_published(spark, output, "numbers"), spark.range(99))


def test_rocksdb_state_store_is_enabled_on_user_provided_session(
    spark, tmp_path, output, model
):
    user_session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    assert "RocksDB" not in user_session.conf.get(provider_key)
    classify.write_word_verdicts(
        model, LandingZone(user_session, tmp_path, "inbox_mail").stream, output
    )
    assert "RocksDB" in user_session.conf.get(provider_key)


@pytest.mark.parametrize(
    "query", [streams.stream_classify_word, streams.stream_folder_verdicts]
)
def test_replay_of_empty_input_produces_empty_table(spark, tmp_path, query):
    assert query(
        spark, write_data_dir(tmp_path, labeled_mail=make_labeled_rows())
    ).isEmpty()
