"""Queries for train/test splits of labeled mail and word model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.evaluation import validation
from mailsift.models.hashed import DEFAULT_TRAIN_SHARE
from mailsift.operators import sampling
from mailsift.operators.records import filter_labeled
from mailsift.queries.shared import LINE_KEY, read_corpus_subject_lines
from mailsift.sources.tables import read_table

TRAIN_PCT = 70


def shuffle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all training records into a reproducible random order."""
    records_df = read_corpus_subject_lines(spark, data_dir).select(*LINE_KEY, "label")
    return sampling.shuffle(records_df, LINE_KEY).drop("places")


def split_by_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the shuffled records into exactly 70% for training and the rest for testing."""
    records_df = read_corpus_subject_lines(spark, data_dir).select(*LINE_KEY, "label")
    return sampling.exact_split(records_df, LINE_KEY, TRAIN_PCT).drop("places")


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducibly assign each labeled message to the training set with probability 0.6."""
    messages_df = filter_labeled(read_table(spark, data_dir, "labeled_mail")).select(
        "msg_id", "label"
    )
    return sampling.random_split(messages_df, ["msg_id"], DEFAULT_TRAIN_SHARE)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word model's training confusion matrix under the default and compat rules."""
    return validation.compute_training_confusion(
        read_table(spark, data_dir, "labeled_mail")
    )


def word_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the word model on 70% of the records and evaluate it on the held-out 30%."""
    records_df = read_corpus_subject_lines(spark, data_dir).select(
        *LINE_KEY, "label", "tokens"
    )
    split_df = sampling.exact_split(records_df, LINE_KEY, TRAIN_PCT).drop(
        "place", "places"
    )
    return validation.evaluate_holdout(split_df, LINE_KEY).select(
        *LINE_KEY, "label", "side", "log_spam", "log_ham", "verdict", "accuracy"
    )


def word_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the word model's accuracy on unseen mail with five-fold cross-validation."""
    return validation.cross_validate(read_table(spark, data_dir, "labeled_mail"))


def word_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each labeled message with a model trained on all others, to find mislabeled mail."""
    return validation.leave_one_out(read_table(spark, data_dir, "labeled_mail"))


def word_weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on each week's labeled mail with a word model trained on all earlier mail."""
    return validation.weekly_backtest(read_table(spark, data_dir, "labeled_mail"))
