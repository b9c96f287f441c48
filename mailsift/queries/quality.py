"""Classifier evaluation and tuning, using user reports on incoming mail as ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.evaluation import comparison, tuning
from mailsift.evaluation.learning_curve import compute_learning_curve
from mailsift.models.calibration import Calibration
from mailsift.operators import metrics
from mailsift.operators.feedback import join_user_labels
from mailsift.operators.mailboxes import with_mailbox
from mailsift.operators.records import extract_first_cleaned_subjects
from mailsift.queries.shared import (
    corpus_records,
    corpus_subjects,
    compute_inbox_margins,
    read_user_labeled_records,
    with_rounded_margin,
    word_model,
)
from mailsift.sources.scratch import new_scratch_path, stage
from mailsift.sources.tables import read_table

HAM_LOSS_BUDGETS_PER_MILLE = (1, 10, 50)

_SMOOTHING = "CAST(smoothing AS decimal(2,1)) AS smoothing"
_GRID_RESULTS = (*metrics.CONFUSION_COLUMNS, "accuracy", "best")


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the word and hashed classifiers, default and compat, on user-labeled messages."""
    inbox = comparison.trim_distinct_messages(read_table(spark, data_dir, "inbox_mail"))
    messages = join_user_labels(inbox, read_table(spark, data_dir, "mail_reports"))
    verdicts = comparison.classify_with_all(
        read_table(spark, data_dir, "labeled_mail"), messages
    )
    return comparison.compute_classifier_metrics(verdicts)


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming messages and underflows per combination of the four classifiers' verdicts."""
    messages = comparison.trim_distinct_messages(
        read_table(spark, data_dir, "inbox_mail")
    )
    verdicts = comparison.classify_with_all(
        read_table(spark, data_dir, "labeled_mail"), messages
    )
    return comparison.compute_classifier_agreement(verdicts)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word model's spam recall and false positive rate at every threshold."""
    return metrics.roc_curve(_user_labeled_margins(spark, data_dir))


def auc_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word model's ROC AUC, overall and per customer domain."""
    margins = _user_labeled_margins(spark, data_dir, "mailbox_id")
    mailboxes = read_table(spark, data_dir, "mailboxes")
    return comparison.auc_by_domain(with_mailbox(margins, mailboxes, "mail_domain"))


def thresholds_for_ham_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold for each false positive rate limit and count the messages it flags."""
    margins = compute_inbox_margins(spark, data_dir, word_model(spark, data_dir))
    thresholds = metrics.find_thresholds_at_fpr(margins, HAM_LOSS_BUDGETS_PER_MILLE)
    return thresholds.withColumnRenamed("flagged", "inbox_flagged")


def calibrate_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert word model margins to spam probabilities, calibrated on user-labeled messages."""
    model_path = new_scratch_path(spark, "model")
    margins = stage(
        compute_inbox_margins(spark, data_dir, word_model(spark, data_dir, model_path))
    )
    calibration = Calibration.fit(margins.filter("label IS NOT NULL"))
    calibration.save(spark, model_path)
    return calibration.apply(margins.drop("label"))


def word_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word model accuracy by training set size, using the most recent labeled mail."""
    labeled_mail = read_table(spark, data_dir, "labeled_mail")
    return compute_learning_curve(
        labeled_mail, read_user_labeled_records(spark, data_dir)
    )


def word_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the word model's smoothing and minimum term count, and save the best model."""
    records = corpus_records(spark, data_dir)
    messages = read_user_labeled_records(spark, data_dir)
    grid = tuning.tune_word_model(records, messages, new_scratch_path(spark, "model"))
    return grid.selectExpr("min_count", _SMOOTHING, "vocab_size", *_GRID_RESULTS)


def hashed_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the hashed model's bucket count and smoothing, and save the best model."""
    inbox = extract_first_cleaned_subjects(read_table(spark, data_dir, "inbox_mail"))
    messages = join_user_labels(inbox, read_table(spark, data_dir, "mail_reports"))
    subjects = corpus_subjects(spark, data_dir)
    grid = tuning.tune_hashed_model(
        subjects, messages, new_scratch_path(spark, "model")
    )
    return grid.selectExpr("buckets", _SMOOTHING, *_GRID_RESULTS)


def _user_labeled_margins(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    messages = read_user_labeled_records(spark, data_dir, *columns).drop("subject")
    scored = with_rounded_margin(word_model(spark, data_dir).score(messages))
    return scored.select(*columns, "label", "margin")
