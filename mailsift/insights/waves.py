"""Detect bursts and campaigns of mail whose subjects are identical or differ only by a random tag.

One campaign can make up much of the dataset, so its messages are counted but never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.times import slot_start
from mailsift.models.word import MESSAGE_KEY, WordModel
from mailsift.operators.counting import deduplicate_tokens, explode_tokens
from mailsift.operators.lookup import Lookup
from mailsift.operators.scoring import aggregate_tokens
from mailsift.sources.scratch import stage

# Subject prefixes that mail clients add to replies and forwarded messages.
REPLY_PREFIXES = ("re", "fw", "fwd")

_SLOT_KEY = ("wording", "slot")


def subject_bursts(
    model: WordModel, messages: DataFrame, gap_minutes: int = 30, min_messages: int = 3
) -> DataFrame:
    """Sessionize messages with identical tokens into bursts, splitting on gaps over ``gap_minutes``.

    Messages are pre-aggregated into time slots no longer than the gap, so a slot never spans
    two bursts and only the slots need to be sessionized. Each burst is scored once.
    """
    slot = slot_start("received_at", gap_minutes).alias("slot")
    normalized_subject = F.array_join("tokens", " ").alias("wording")
    slotted_messages = messages.select(
        normalized_subject, slot, "msg_id", "mailbox_id", "received_at"
    )
    slotted_messages = stage(slotted_messages, "slotted").filter("wording != ''")
    burst_slots = _sessionize_slots(slotted_messages, gap_minutes).filter(
        F.col("messages") >= min_messages
    )

    bursts = (
        Lookup.measured(stage(burst_slots, "burst-slots"), *_SLOT_KEY)
        .attach(slotted_messages)
        .filter("started_at IS NOT NULL")
        .groupBy("wording", "started_at", "messages")
        .agg(
            F.expr("max(received_at) AS ended_at"),
            F.expr("count(DISTINCT mailbox_id) AS mailbox_count"),
            F.expr("min(msg_id) AS msg_id"),
        )
    )
    return model.score(bursts.withColumn("tokens", F.split("wording", " "))).select(
        "wording", "started_at", "ended_at", "messages", "mailbox_count", "verdict"
    )


def find_tagged_campaigns(
    model: WordModel,
    messages: DataFrame,
    min_tagged: int = 3,
    min_words: int = 2,
    hours: int = 12,
) -> DataFrame:
    """Find campaigns that add random tags to a subject ``template`` to evade duplicate detection.

    A tag is a word that occurs in only one message. The remaining words, in order, form the
    template, which needs ``min_words`` distinct words excluding reply prefixes. Unlike ordinary
    mail with rare words, a campaign has a peak: a window of ``hours`` clock hours starting at
    ``peak_start`` contains at least ``min_tagged`` and more than half of its ``tagged_messages``.

    Out-of-vocabulary words bias the score towards one class, so tags can cause mixed verdicts
    within a campaign. ``spam_messages`` counts the ``messages`` that the model classifies as spam.
    """
    hour = slot_start("received_at").alias("hour")
    scored = model.score(messages.select("msg_id", hour, "tokens"), keep_tokens=True)
    scored = stage(
        scored.selectExpr("msg_id", "hour", "tokens", "verdict = 'spam' AS is_spam")
    )
    doc_freqs = (
        explode_tokens(deduplicate_tokens(scored))
        .groupBy("term")
        .agg(F.expr("count(*) AS spread"))
    )
    shared_terms = Lookup.measured(
        stage(doc_freqs.filter("spread > 1"), "shared-terms"), "term"
    )

    template_sql = "sort_array(collect_list(struct(position, term)) FILTER (WHERE spread > 1)).term AS kept"
    distinct_word_count = F.size(F.array_except("kept", F.lit(list(REPLY_PREFIXES))))
    epoch_hour = F.unix_date(F.to_date("hour")) * 24 + F.hour("hour")
    forward_window = (
        Window.partitionBy("template").orderBy(epoch_hour).rangeBetween(0, hours - 1)
    )
    return (
        aggregate_tokens(scored, MESSAGE_KEY, shared_terms, [F.expr(template_sql)])
        .filter(distinct_word_count >= min_words)
        .groupBy(F.array_join("kept", " ").alias("template"), "hour")
        .agg(
            F.expr("count(*) AS in_hour"),
            F.expr("count_if(size(kept) < token_count) AS tagged"),
            F.expr("count_if(is_spam) AS spam"),
        )
        .withColumn(
            "ahead",
            F.when(F.col("tagged") > 0, F.sum("tagged").over(forward_window)).otherwise(
                0
            ),
        )
        .groupBy("template")
        .agg(
            F.expr("sum(in_hour) AS messages"),
            F.expr("sum(tagged) AS tagged_messages"),
            F.expr("sum(spam) AS spam_messages"),
            F.expr("min_by(hour, struct(-ahead, hour)) AS peak_start"),
            F.expr("max(ahead) AS peak_tagged"),
        )
        .filter(f"peak_tagged >= {min_tagged:d} AND 2 * peak_tagged > tagged_messages")
    )


def _sessionize_slots(slotted_messages: DataFrame, gap_minutes: int) -> DataFrame:
    """Return one row per ``wording`` and ``slot`` with its burst's start time and message count."""
    slot_window = Window.partitionBy("wording").orderBy("slot")
    session_expiry = F.lag("last_at").over(slot_window) + F.expr(
        f"INTERVAL {gap_minutes:d} MINUTES"
    )
    session_start = F.expr("IF(first_at <= deadline, NULL, first_at)")
    session_size = F.sum("in_slot").over(Window.partitionBy("wording", "started_at"))
    return (
        slotted_messages.groupBy(*_SLOT_KEY)
        .agg(
            F.expr("min(received_at) AS first_at"),
            F.expr("max(received_at) AS last_at"),
            F.expr("count(*) AS in_slot"),
        )
        .withColumn("deadline", session_expiry)
        .withColumn("started_at", F.max(session_start).over(slot_window))
        .select(*_SLOT_KEY, "started_at", session_size.alias("messages"))
    )
