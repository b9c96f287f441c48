"""Reports on the corpus, its vocabulary and the classified mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.functions.times import week_start
from mailsift.functions.verdicts import margin
from mailsift.insights import corpus, sketches, terms, themes, verdicts, waves
from mailsift.operators.counting import count_terms
from mailsift.operators.feedback import with_reported_label
from mailsift.queries.shared import (
    corpus_records,
    corpus_subjects,
    read_inbox_records,
    received_on,
    word_model,
)
from mailsift.sources.scratch import new_scratch_path, stage
from mailsift.sources.snapshots import publish_table
from mailsift.sources.tables import read_table, read_tables


def messages_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per class, including how many have no subject or multiple subjects."""
    return corpus.messages_per_class(
        *read_tables(spark, data_dir, "labeled_mail", "inbox_mail")
    )


def subject_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects labeled both spam and ham, where resolving to ham discards spam evidence."""
    return corpus.find_label_conflicts(read_table(spark, data_dir, "labeled_mail"))


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each hash bucket, including how many are spam-only or ham-only."""
    return corpus.bucket_collisions(corpus_subjects(spark, data_dir))


def top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most discriminative terms for each class."""
    return terms.top_terms(word_model(spark, data_dir))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word model's cumulative vocabulary size and spam prior by day."""
    return terms.vocabulary_growth(corpus_records(spark, data_dir, received_on()))


def daily_term_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift of inbox subjects from the training terms, to decide when to retrain."""
    training_counts = stage(count_terms(corpus_records(spark, data_dir)), "terms")
    return terms.compute_daily_drift(
        read_inbox_records(spark, data_dir, received_on()), training_counts
    )


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring out-of-vocabulary terms in incoming mail, with their user report counts."""
    reports = read_table(spark, data_dir, "mail_reports")
    messages = with_reported_label(
        read_inbox_records(spark, data_dir, received_on()), reports
    )
    return terms.emerging_terms(messages, count_terms(corpus_records(spark, data_dir)))


def explain_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three terms per message that contributed most to its verdict."""
    return verdicts.explain_verdicts(
        word_model(spark, data_dir), read_inbox_records(spark, data_dir)
    )


def mailbox_spam_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each mailbox's daily digest: counts, 7-day spam rate and lowest-confidence spam."""
    messages = read_inbox_records(spark, data_dir, "mailbox_id", received_on()).drop(
        "subject"
    )
    scored = word_model(spark, data_dir).score(messages)
    return verdicts.build_spam_digest(scored, read_table(spark, data_dir, "mailboxes"))


def subject_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of messages with identical subject tokens, and the word model's verdicts."""
    messages = read_inbox_records(spark, data_dir, "mailbox_id", "received_at")
    return waves.subject_bursts(word_model(spark, data_dir), messages)


def tagged_subject_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns that add a random tag to each subject, and count their spam verdicts."""
    messages = read_inbox_records(spark, data_dir, "received_at")
    return waves.find_tagged_campaigns(word_model(spark, data_dir), messages)


def spam_subject_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incoming spam into themes, each with its size, representative terms and an example."""
    scored = word_model(spark, data_dir).score(
        read_inbox_records(spark, data_dir), keep_tokens=True
    )
    return themes.find_themes(scored.filter("verdict = 'spam'"))


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary sizes per class and week from stored sketches, for model sizing."""
    records = corpus_records(
        spark, data_dir, week_start("received_at").alias("week_start")
    )
    path = new_scratch_path(spark, "sketches")
    stored_sketches = publish_table(
        sketches.build_vocabulary_sketches(records), path, "sketches"
    )
    return sketches.estimate_vocabulary_sizes(stored_sketches)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's most frequent incoming subject terms without counting every term."""
    return sketches.frequent_terms(read_inbox_records(spark, data_dir, received_on()))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the word model's margin, to monitor score drift."""
    messages = read_inbox_records(spark, data_dir, received_on()).drop("subject")
    scored = word_model(spark, data_dir).score(messages)
    return sketches.estimate_margin_quantiles(scored.withColumn("margin", margin()))


def approx_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each incoming term's training counts from a saved fixed-size count-min sketch."""
    path = new_scratch_path(spark, "count-sketch")
    sketches.CountMinSketch.build(corpus_records(spark, data_dir), path)
    return sketches.CountMinSketch.load(spark, path).estimate(
        read_inbox_records(spark, data_dir)
    )
