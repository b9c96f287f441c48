"""Input datasets and models shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.verdicts import margin, round_score
from mailsift.labels import HAM, SPAM
from mailsift.models.hashed import HashedFeatures, HashedModel
from mailsift.models.word import WordModel
from mailsift.operators.feedback import join_user_labels, with_reported_label
from mailsift.operators.records import (
    extract_distinct_subjects,
    incoming_records,
    filter_labeled,
    extract_subject_lines,
    build_training_records,
)
from mailsift.sources.files import Location
from mailsift.sources.folders import unpack_files
from mailsift.sources.scratch import new_scratch_path
from mailsift.sources.tables import read_table

INBOX = "inbox"
LINE_KEY = ("msg_id", "line_no")


def received_on() -> Column:
    """Return the UTC date of ``received_at``."""
    return F.to_date("received_at").alias("received_on")


def corpus_records(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read the word classifier's training records, with any extra message ``columns``."""
    mail = read_table(spark, data_dir, "labeled_mail")
    return build_training_records(mail.select("msg_id", "label", *columns, "raw"))


def read_corpus_subject_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training records with their full subject lines, keyed by ``LINE_KEY``."""
    mail = read_table(spark, data_dir, "labeled_mail")
    return extract_subject_lines(filter_labeled(mail).select("msg_id", "label", "raw"))


def corpus_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hashed classifier's distinct training subjects."""
    return extract_distinct_subjects(read_table(spark, data_dir, "labeled_mail"))


def read_inbox_records(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read the deduplicated incoming messages with subject, tokens and any extra ``columns``."""
    mail = read_table(spark, data_dir, "inbox_mail")
    return incoming_records(mail.select("msg_id", *columns, "raw"))


def read_user_labeled_records(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read the incoming messages that users reported as ham or spam, with that ``label``."""
    reports = read_table(spark, data_dir, "mail_reports")
    return join_user_labels(read_inbox_records(spark, data_dir, *columns), reports)


def word_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> WordModel:
    """Fit the word model on all labeled mail, saving it to ``model_path`` if given."""
    return WordModel.fit(corpus_records(spark, data_dir), path=model_path)


def fit_and_save_word_model(
    spark: SparkSession, data_dir: str, compat: bool = False
) -> str:
    """Fit the word model on all labeled mail, save it and return its path."""
    model_path = new_scratch_path(spark, "word-model")
    mail = read_table(spark, data_dir, "labeled_mail")
    WordModel.fit(build_training_records(mail, compat), compat, model_path)
    return model_path


def fit_and_save_hashed_model(
    spark: SparkSession, data_dir: str, compat: bool = False
) -> str:
    """Fit the hashed model on all distinct training subjects, save it and return its path."""
    model_path = new_scratch_path(spark, "hashed-model")
    subjects = extract_distinct_subjects(
        read_table(spark, data_dir, "labeled_mail"), compat
    )
    HashedModel.fit(subjects, HashedFeatures(compat=compat)).save(spark, model_path)
    return model_path


def with_rounded_margin(scored: DataFrame) -> DataFrame:
    """Add a ``margin`` column rounded to six decimal places."""
    return scored.withColumn("margin", round_score(margin()))


def compute_inbox_margins(
    spark: SparkSession, data_dir: str, model: WordModel
) -> DataFrame:
    """Return each incoming message's ``msg_id``, ``margin`` and user ``label`` (null if none)."""
    scored = with_rounded_margin(
        model.score(read_inbox_records(spark, data_dir).drop("subject"))
    )
    reports = read_table(spark, data_dir, "mail_reports")
    return with_reported_label(scored.select("msg_id", "margin"), reports)


def unpack_mail_files(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived files to a new scratch folder and return its path.

    An archive has no rows for empty folders, so the three mail folders are always created.
    """
    root = Location(spark, new_scratch_path(spark, "mail-files"))
    for folder in (HAM, SPAM, INBOX):
        (root / folder).make_folder()
    unpack_files(read_table(spark, data_dir, "mail_files"), root.path)
    return root.path
