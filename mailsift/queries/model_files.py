"""Queries on externally trained word models stored as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.evaluation.comparison import compare_assigned_to_global
from mailsift.models.word import STAT_COLUMNS, TERMS_TABLE
from mailsift.models.word_sets import STATS_TABLE
from mailsift.operators.lookup import Lookup
from mailsift.operators.model_files import parse_headers, model_terms, validate
from mailsift.plans import model_files as jobs
from mailsift.queries.shared import read_user_labeled_records, word_model
from mailsift.sources.scratch import new_scratch_path
from mailsift.sources.tables import read_table, read_tables


def load_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the usable model files, and list each one's distinct terms with its header values."""
    files = read_table(spark, data_dir, "model_files")
    imported = jobs.import_model_files(files, new_scratch_path(spark, "models"))
    stats = Lookup.measured(imported.table(STATS_TABLE), "model_id")
    return stats.attach(imported.table(TERMS_TABLE))


def validate_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check model files for malformed headers or lines, conflicting terms and size mismatches."""
    return validate(read_table(spark, data_dir, "model_files"))


def merge_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all usable model files into one saved word model by summing their term counts."""
    files = read_table(spark, data_dir, "model_files")
    model = jobs.merge_model_files(files, new_scratch_path(spark, "model")).model
    return model.with_stats(model.terms)


def classify_with_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming message with the model file that is assigned to its mailbox."""
    inputs = read_tables(spark, data_dir, "inbox_mail", "mailboxes", "model_files")
    return jobs.classify_by_mailbox(*inputs, new_scratch_path(spark, "verdicts"))


def audit_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-file and global model accuracy on reported mail, to find models to retire."""
    messages = read_user_labeled_records(spark, data_dir, "mailbox_id")
    mailboxes, files = read_tables(spark, data_dir, "mailboxes", "model_files")
    return compare_assigned_to_global(
        word_model(spark, data_dir), messages, mailboxes, files
    )


def refresh_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model file from its mailboxes' reports, and read back the new files' terms."""
    inputs = read_tables(
        spark, data_dir, "model_files", "mailboxes", "inbox_mail", "mail_reports"
    )
    files = jobs.refresh_model_files(
        *inputs, new_scratch_path(spark, "model-files")
    ).files
    stats = Lookup.measured(
        parse_headers(files).select("model_id", *STAT_COLUMNS), "model_id"
    )
    return stats.attach(model_terms(files))
