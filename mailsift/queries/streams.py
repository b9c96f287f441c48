"""Queries that run each streaming job on a replay of the stored tables, restarting mid-stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from mailsift.models.hashed import HashedModel
from mailsift.models.word import WordModel
from mailsift.plans import VERDICTS_TABLE
from mailsift.plans.hashed import SUBJECTS_TABLE
from mailsift.queries.shared import (
    INBOX,
    fit_and_save_hashed_model,
    fit_and_save_word_model,
)
from mailsift.sources.mail import MESSAGES_TABLE
from mailsift.sources.scratch import new_scratch_path
from mailsift.sources.snapshots import Snapshot, read_published
from mailsift.sources.tables import read_table, read_tables
from mailsift.streaming import adaptive, classify, learning, matching
from mailsift.streaming.replay import FolderFeed, MailAndReportsFeed, TableFeed, replay

_VERDICT_COLUMNS = ("subject", "log_spam", "log_ham", "verdict")


def stream_classify_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify mail with the saved word model as it arrives, with one verdict per message."""
    feed = _create_table_feed(spark, data_dir, "inbox_mail")
    output_path = new_scratch_path(spark, "verdicts")
    mail = feed.stream.select("msg_id", "mailbox_id", "raw")
    replay(
        spark,
        classify.write_word_verdicts(
            _load_word_model(spark, data_dir), mail, output_path
        ),
        feed,
    )
    verdicts = read_published(spark, output_path, VERDICTS_TABLE)
    return verdicts.select("msg_id", "mailbox_id", *_VERDICT_COLUMNS)


def stream_classify_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message once to a spam, ham or unsorted folder using the saved hashed model."""
    feed = _create_table_feed(spark, data_dir, "inbox_mail")
    output_path = new_scratch_path(spark, "delivered")
    model = HashedModel.load(spark, fit_and_save_hashed_model(spark, data_dir))
    replay(
        spark, classify.deliver_with_hashed_model(model, feed.stream, output_path), feed
    )
    delivered = read_published(spark, output_path, MESSAGES_TABLE)
    return delivered.select("msg_id", "folder", "subject", "prediction")


def stream_folder_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch an inbox folder, and classify each new message file once with the word model."""
    feed = FolderFeed(read_table(spark, data_dir, "mail_files"), INBOX)
    output_path = new_scratch_path(spark, "verdicts")
    replay(
        spark,
        classify.write_file_verdicts(
            _load_word_model(spark, data_dir), feed.folder, output_path
        ),
        feed,
    )
    return read_published(spark, output_path, VERDICTS_TABLE).select(
        "file_path", *_VERDICT_COLUMNS
    )


def stream_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the saved word model as labeled mail arrives."""
    feed = _create_table_feed(spark, data_dir, "labeled_mail")
    output_path = new_scratch_path(spark, "model")
    replay(
        spark, learning.train_word_model_incrementally(feed.stream, output_path), feed
    )
    model = WordModel.of_snapshot(Snapshot.latest(spark, output_path))
    return model.with_stats(model.terms)


def stream_dedup_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the table of distinct training subjects as labeled mail arrives."""
    feed = _create_table_feed(spark, data_dir, "labeled_mail")
    output_path = new_scratch_path(spark, "subjects")
    replay(spark, learning.upsert_distinct_subjects(feed.stream, output_path), feed)
    return read_published(spark, output_path, SUBJECTS_TABLE)


def stream_hourly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of spam, ham and unscored mail, updating them for late data."""
    feed = _create_table_feed(spark, data_dir, "inbox_mail")
    output_path = new_scratch_path(spark, "hours")
    replay(
        spark,
        classify.write_hourly_counts(
            _load_word_model(spark, data_dir), feed.stream, output_path
        ),
        feed,
    )
    return read_published(spark, output_path, classify.HOURS_TABLE).select(
        "hour_start",
        "spam_messages",
        "ham_messages",
        "unscored",
        "spam_share",
        "delayed",
    )


def stream_verdicts_with_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the report and mail streams to identify false negatives and false positives."""
    feed = MailAndReportsFeed(
        *read_tables(spark, data_dir, "inbox_mail", "mail_reports")
    )
    model = _load_word_model(spark, data_dir)
    output_path = new_scratch_path(spark, "matches")
    replay(
        spark,
        matching.write_report_outcomes(model, feed.mail, feed.reports, output_path),
        feed,
    )
    return read_published(spark, output_path, matching.MATCHES_TABLE)


def stream_adaptive_filter(
    spark: SparkSession, data_dir: str, interval: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Classify each incoming message with a model updated from all earlier reports."""
    labeled_mail, *feed_tables = read_tables(
        spark, data_dir, "labeled_mail", "inbox_mail", "mail_reports"
    )
    feed = MailAndReportsFeed(*feed_tables, interval)
    output_path = new_scratch_path(spark, "filter")
    replay(
        spark,
        adaptive.adaptive_filter(labeled_mail, feed.mail, feed.reports, output_path),
        feed,
    )
    verdicts = read_published(spark, output_path, VERDICTS_TABLE)
    return verdicts.select("msg_id", "vocab_size", "log_spam", "log_ham", "verdict")


def _create_table_feed(spark: SparkSession, data_dir: str, table: str) -> TableFeed:
    return TableFeed(read_table(spark, data_dir, table))


def _load_word_model(spark: SparkSession, data_dir: str) -> WordModel:
    return WordModel.load(spark, fit_and_save_word_model(spark, data_dir))
