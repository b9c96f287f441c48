"""Queries that run each preprocessing step in isolation, to inspect its effect on real mail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions import hashed_subjects, text, word_subjects
from mailsift.labels import CLASSES
from mailsift.models.hashed import HashedFeatures
from mailsift.operators import records
from mailsift.queries.shared import (
    INBOX,
    LINE_KEY,
    read_corpus_subject_lines,
    corpus_subjects,
    unpack_mail_files,
)
from mailsift.sources.folders import read_folders
from mailsift.sources.scratch import new_scratch_path
from mailsift.sources.snapshots import Snapshot
from mailsift.sources.tables import read_table


def read_labeled_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages from the ham and spam folders, labeled by folder."""
    root = unpack_mail_files(spark, data_dir)
    return read_folders(spark, {f"{root}/{label}": label for label in CLASSES})


def read_unlabeled_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages from the inbox folder."""
    root = unpack_mail_files(spark, data_dir)
    return read_folders(spark, {f"{root}/{INBOX}": None}).drop("label")


def mail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the ham and spam messages into numbered lines."""
    labeled_df = records.filter_labeled(read_table(spark, data_dir, "labeled_mail"))
    return records.explode_lines(labeled_df).select(*LINE_KEY, "label", "line")


def subject_lines_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word classifier's subject lines: those that contain the subject marker."""
    return _select_from_subject_lines(spark, data_dir, "label", "line")


def subject_lines_first_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashed classifier's subject lines, matched on their first word."""
    return mail_lines(spark, data_dir).filter(
        hashed_subjects.opens_with_keyword("line")
    )


def subject_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each subject both after its marker (default) and at a fixed offset (compat)."""
    compat_subject = word_subjects.extract_subject_by_offset("line").alias(
        "compat_subject"
    )
    return _select_from_subject_lines(spark, data_dir, "subject", compat_subject)


def subject_by_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the subject markers from the hashed classifier's subject lines."""
    subject = hashed_subjects.remove_marker("line").alias("subject")
    return subject_lines_first_word(spark, data_dir).select(*LINE_KEY, subject)


def subject_first_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each subject's first non-empty pipe-delimited segment, as used in compat training."""
    segment = word_subjects.first_segment(
        word_subjects.extract_subject_by_offset("line")
    ).alias("segment")
    return _select_from_subject_lines(spark, data_dir, segment)


def first_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subject that each classifier uses to classify an incoming message."""
    subjects_df = read_table(spark, data_dir, "inbox_mail").select(
        "msg_id",
        word_subjects.first_subject("raw").alias("word_subject"),
        hashed_subjects.extract_first_subject("raw").alias("hashed_subject"),
    )
    return records.deduplicate_messages(subjects_df)


def clean_alphanumeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only ASCII letters, digits and spaces in the hashed classifier's subjects."""
    cleaned = text.clean_alphanumeric("subject")
    return subject_by_marker(spark, data_dir).withColumn("cleaned", cleaned)


def clean_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation from the word classifier's subjects and lowercase them."""
    cleaned = text.clean_punctuation("subject").alias("cleaned")
    return _select_from_subject_lines(spark, data_dir, "subject", cleaned)


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in each subject using both the default and compat rules."""
    normalized = text.normalize_whitespace("subject").alias("normalized")
    compat_normalized = text.normalize_whitespace("subject", compat=True).alias(
        "compat_normalized"
    )
    return _select_from_subject_lines(spark, data_dir, normalized, compat_normalized)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each training record into one row per token, with its zero-based position."""
    token = F.posexplode_outer("tokens").alias("position", "token")
    return _select_from_subject_lines(spark, data_dir, token).filter(
        "token IS NOT NULL"
    )


def word_subject_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each subject line using both the default and compat rules."""
    compat_tokens = F.transform(
        word_subjects.compat_training_tokens("line"), text.trim_blanks
    )
    columns = ("label", "subject", "tokens", compat_tokens.alias("compat_tokens"))
    return _select_from_subject_lines(spark, data_dir, *columns)


def drop_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming subject's raw compat split alongside the tokens that are scored."""
    inbox_df = records.incoming_records(
        read_table(spark, data_dir, "inbox_mail"), compat=True
    )
    return inbox_df.select(
        "msg_id", text.split_keeping_empty("subject").alias("pieces"), "tokens"
    )


def route_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training records partitioned by label and read them back."""
    subjects_df = _select_from_subject_lines(spark, data_dir, "label", "subject")
    snapshot = Snapshot.blank(spark, new_scratch_path(spark, "classes"))
    return snapshot.put("records", subjects_df, ["label"]).publish().table("records")


def union_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the subjects from the spam and ham folders."""
    lines_df = records.extract_subject_lines(read_labeled_mail(spark, data_dir))
    return lines_df.select("file_path", "line_no", "label", "subject")


def dedup_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned subjects, labeling a subject ham if it occurs in any ham message."""
    return corpus_subjects(spark, data_dir)


def hash_whole_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each distinct subject to the single bucket used to train a compat hashed model."""
    bucket = HashedFeatures().bucket("subject").alias("bucket")
    return corpus_subjects(spark, data_dir).select("subject", bucket)


def hash_subject_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the words of each distinct subject to buckets, preserving word order."""
    buckets = HashedFeatures().for_classifying("subject").alias("buckets")
    return corpus_subjects(spark, data_dir).select("subject", buckets)


def _select_from_subject_lines(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return read_corpus_subject_lines(spark, data_dir).select(*LINE_KEY, *columns)
