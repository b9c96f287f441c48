"""Data quality checks for the classifiers' input corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions import hashed_subjects, word_subjects
from mailsift.functions.text import split_at_spaces
from mailsift.labels import CLASSES
from mailsift.models.hashed import HashedFeatures
from mailsift.operators.counting import count_terms
from mailsift.operators.records import extract_cleaned_subjects


def messages_per_class(labeled: DataFrame, inbox: DataFrame) -> DataFrame:
    """Count messages and extracted subjects per ``mail_class`` (ham, spam, other or inbox)."""
    profile_cols = [
        F.expr("ifnull(raw = '', true) AS empty"),
        F.zeroifnull(F.array_size(word_subjects.all_subjects("raw"))).alias("word"),
        F.zeroifnull(F.array_size(hashed_subjects.extract_subject_lines("raw"))).alias(
            "hashed"
        ),
    ]
    label = F.col("label")
    mail_class = F.when(label.isin(*CLASSES), label).otherwise("other")
    labeled_profile = labeled.select(
        "msg_id", *profile_cols, mail_class.alias("mail_class")
    )
    inbox_profile = (
        inbox.select("msg_id", *profile_cols)
        .distinct()
        .withColumn("mail_class", F.lit("inbox"))
    )
    return (
        labeled_profile.unionByName(inbox_profile)
        .groupBy("mail_class")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count_if(empty) AS empty_messages"),
            F.expr("sum(word) AS word_records"),
            F.expr("count_if(word = 0) AS no_subject"),
            F.expr("count_if(word > 1) AS several_subjects"),
            F.expr("sum(hashed) AS hashed_records"),
        )
    )


def find_label_conflicts(labeled: DataFrame) -> DataFrame:
    """Find cleaned subjects that have both labels. ``overruled`` means spam is the majority."""
    first_ham_sql = (
        "min_by(msg_id, struct(received_at, msg_id)) FILTER (WHERE label = 'ham')"
    )
    return (
        extract_cleaned_subjects(labeled)
        .groupBy("subject")
        .agg(
            F.expr("count_if(label = 'spam') AS spam_messages"),
            F.expr("count_if(label = 'ham') AS ham_messages"),
            F.expr(f"{first_ham_sql} AS first_ham_id"),
        )
        .filter("spam_messages > 0 AND ham_messages > 0")
        .selectExpr("*", "spam_messages > ham_messages AS overruled")
    )


def bucket_collisions(
    subjects: DataFrame, features: HashedFeatures = HashedFeatures()
) -> DataFrame:
    """Report word counts, class overlap and the most frequent word for each hash bucket."""
    term_counts = count_terms(
        subjects.select("label", split_at_spaces("subject").alias("tokens"))
    )
    occurrences = F.expr("spam_count + ham_count AS uses")
    bucket_stats = (
        term_counts.select("*", occurrences, features.bucket("term").alias("bucket"))
        .groupBy("bucket")
        .agg(
            F.expr("sum(uses) AS occurrences"),
            F.expr("count(*) AS distinct_words"),
            F.expr("count_if(ham_count = 0) AS spam_only_words"),
            F.expr("count_if(spam_count = 0) AS ham_only_words"),
            F.expr("min_by(term, struct(-uses, term)) AS top_word"),
            F.expr("max(uses) / sum(uses) AS top_share"),
        )
    )
    all_buckets = subjects.sparkSession.range(features.buckets).selectExpr(
        "int(id) AS bucket"
    )
    count_cols = ["occurrences", "distinct_words", "spam_only_words", "ham_only_words"]
    return all_buckets.join(bucket_stats, "bucket", "left").fillna(0, count_cols)
