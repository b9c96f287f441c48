"""Backtest nightly retraining on user reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.models.word import MESSAGE_KEY
from mailsift.models.word_sets import WordModelSet
from mailsift.operators.counting import merge_term_counts, count_terms
from mailsift.operators.feedback import KnownMail, count_changes, daily_label_changes
from mailsift.operators.records import (
    deduplicate_messages,
    with_first_subject,
    filter_labeled,
    explode_subjects,
    with_subjects,
)
from mailsift.sources.scratch import stage

_DATE_COLUMN = "received_on"


def classify_with_daily_models(
    labeled_mail: DataFrame, inbox: DataFrame, reports: DataFrame
) -> DataFrame:
    """Score each distinct message with the word model as of the start of the day it was received.

    Instead of building a model per day, reports are converted to dated term count deltas. A
    cumulative sum per term then gives each day's counts, only for the terms in that day's mail.
    """
    corpus = stage(
        with_subjects(labeled_mail.select("msg_id", "label", "raw")), "filed"
    )
    dated_inbox = inbox.select(
        "msg_id", F.to_date("received_at").alias(_DATE_COLUMN), "raw"
    )
    messages = stage(deduplicate_messages(with_subjects(dated_inbox)), "messages")
    records = with_first_subject(messages).select("msg_id", _DATE_COLUMN, "tokens")

    initial_counts = count_terms(explode_subjects(filter_labeled(corpus)))
    label_changes = daily_label_changes(
        KnownMail(corpus, messages, "subjects"), reports, _DATE_COLUMN
    )
    query_terms = records.selectExpr(
        _DATE_COLUMN,
        "explode_outer(tokens) AS term",
        "0L AS spam_count",
        "0L AS ham_count",
    )
    counts = merge_term_counts(
        initial_counts.withColumn(_DATE_COLUMN, F.lit(None).cast("date")),
        count_changes(explode_subjects(label_changes), _DATE_COLUMN),
        query_terms,
        by=(_DATE_COLUMN,),
    )
    return WordModelSet.as_of(counts, _DATE_COLUMN).score(records, MESSAGE_KEY)
