"""Transform messages into training and scoring records for the classifiers.

Each function takes mail with a ``raw`` column, replaces it, and passes other columns through.
Subjects are always extracted before any shuffle, so message bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions import hashed_subjects, word_subjects
from mailsift.functions.text import (
    split_at_line_ends,
    split_at_spaces,
    split_lines,
    tokenize,
)
from mailsift.labels import CLASSES
from mailsift.operators.copies import deduplicate


def filter_labeled(mail: DataFrame) -> DataFrame:
    """Keep rows whose label is exactly ham or spam."""
    return mail.filter(F.col("label").isin(*CLASSES))


def deduplicate_messages(mail: DataFrame) -> DataFrame:
    """Deduplicate by ``msg_id``. Duplicate deliveries are combined before the shuffle."""
    return deduplicate(mail, "msg_id")


def explode_lines(mail: DataFrame) -> DataFrame:
    """Explode ``raw`` into one row per line, with a 1-based ``line_no`` and ``line``."""
    lines = mail.select("*", F.posexplode(split_lines("raw")).alias("line_no", "line"))
    return lines.withColumn("line_no", F.expr("line_no + 1")).drop("raw")


def extract_subject_lines(mail: DataFrame) -> DataFrame:
    """Extract the word classifier's subject lines as ``line_no, line, subject, tokens``."""
    lines = explode_lines(mail).filter(word_subjects.has_marker("line"))
    return build_incoming_records(
        lines.withColumn("subject", word_subjects.first_subject("line"))
    )


def strip_bodies(mail: DataFrame) -> DataFrame:
    """Keep only the lines of ``raw`` that can affect any of the classifiers."""
    relevant_lines = F.filter(
        split_at_line_ends("raw"),
        lambda line: F.lower(line).contains(hashed_subjects.KEYWORD)
        | (F.rtrim(line) == ""),
    )
    return mail.withColumn("raw", F.array_join(relevant_lines, "\n"))


def with_subjects(mail: DataFrame) -> DataFrame:
    """Replace ``raw`` with ``subjects``, an array of the word classifier's training subjects."""
    return mail.withColumn("subjects", word_subjects.all_subjects("raw")).drop("raw")


def explode_subjects(messages: DataFrame) -> DataFrame:
    """Explode ``subjects`` into one row per subject, with ``record_no`` and ``tokens``."""
    records = messages.select(
        "*", F.posexplode_outer("subjects").alias("record_no", "subject")
    )
    # An inner explode would make Spark re-evaluate the array just to filter out empty arrays.
    return build_incoming_records(records.filter("record_no IS NOT NULL")).drop(
        "subjects", "subject"
    )


def with_first_subject(messages: DataFrame) -> DataFrame:
    """Add the first of ``subjects`` as ``subject``, with its ``tokens``, for classification."""
    return build_incoming_records(messages.withColumn("subject", F.get("subjects", 0)))


def build_training_records(mail: DataFrame, compat: bool = False) -> DataFrame:
    """Build the word classifier's training records, one per ham or spam subject line.

    Each record is keyed by ``msg_id, record_no`` and includes its ``tokens``.
    """
    mail = filter_labeled(mail)
    if not compat:
        return explode_subjects(with_subjects(mail))
    lines = F.posexplode(word_subjects.marked_lines("raw")).alias("record_no", "line")
    tokens = word_subjects.compat_training_tokens("line")
    return mail.select("*", lines).withColumn("tokens", tokens).drop("raw", "line")


def extract_first_subjects(mail: DataFrame, compat: bool = False) -> DataFrame:
    """Return one row per distinct message with the ``subject`` used to classify it, or null."""
    extract_subject = (
        word_subjects.compat_first_subject if compat else word_subjects.first_subject
    )
    return deduplicate_messages(
        mail.withColumn("subject", extract_subject("raw")).drop("raw")
    )


def build_incoming_records(messages: DataFrame, compat: bool = False) -> DataFrame:
    """Tokenize ``subject`` into ``tokens``, which is null if there is no subject."""
    return messages.withColumn(
        "tokens", (split_at_spaces if compat else tokenize)("subject")
    )


def incoming_records(mail: DataFrame, compat: bool = False) -> DataFrame:
    """Prepare mail for a word model: one row per distinct message, with subject and tokens."""
    return build_incoming_records(extract_first_subjects(mail, compat), compat)


def extract_cleaned_subjects(mail: DataFrame, compat: bool = False) -> DataFrame:
    """Return one row per ham or spam message and distinct ``subject`` for the hashed classifier."""
    subject = F.explode(hashed_subjects.extract_subjects("raw", compat))
    return filter_labeled(mail).withColumn("subject", subject).drop("raw")


def extract_distinct_subjects(mail: DataFrame, compat: bool = False) -> DataFrame:
    """Return distinct cleaned subjects for the hashed classifier. Ham wins label conflicts."""
    return (
        extract_cleaned_subjects(mail, compat)
        .groupBy("subject")
        .agg(resolve_label_conflict())
    )


def resolve_label_conflict() -> Column:
    """Return an aggregate for a subject's ``label``: ham if any row is ham, otherwise spam."""
    return F.expr("IF(bool_or(label = 'ham'), 'ham', 'spam') AS label")


def extract_first_cleaned_subjects(mail: DataFrame, compat: bool = False) -> DataFrame:
    """Prepare mail for a hashed model: one row per distinct message, with its ``subject``."""
    subject = hashed_subjects.extract_first_subject("raw", compat)
    return deduplicate_messages(mail.withColumn("subject", subject).drop("raw"))
