"""Reports on the word model's verdicts for incoming mail, for users and filter administrators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.verdicts import verdict_from_margin, margin, round_score
from mailsift.models.word import WordModel
from mailsift.operators.counting import explode_tokens
from mailsift.operators.ordering import top_n_per_group
from mailsift.sources.scratch import stage


def explain_verdicts(
    model: WordModel, messages: DataFrame, count: int = 3
) -> DataFrame:
    """Return up to ``count`` terms per message that contributed most to its verdict."""
    rule = model.stats.margin_rule(model.smoothing)
    term_counts = (
        explode_tokens(messages)
        .groupBy("msg_id", "term")
        .agg(F.expr("int(count(*)) occurrences"))
    )
    message_margin = F.expr(f"({rule.bias}) + sum(pull) OVER (PARTITION BY msg_id)")
    contributions = (
        model.lookup.select(F.expr(f"{rule.weight} AS weight"))
        .attach(term_counts)
        .selectExpr(
            "*", f"occurrences * (({rule.per_token}) + ifnull(weight, 0)) AS pull"
        )
        .withColumn("margin", message_margin)
        .withColumn("verdict", verdict_from_margin(F.col("margin")))
        .selectExpr("*", "IF(verdict = 'spam', pull, -pull) AS contribution")
    )
    rounded_score = round_score(F.col("contribution"))
    top_terms = top_n_per_group(
        contributions.filter(rounded_score > 0),
        ["msg_id"],
        [rounded_score.desc(), "term"],
        count,
    )
    return top_terms.select(
        "msg_id", "place", "verdict", "term", "occurrences", "contribution"
    )


def build_spam_digest(
    scored: DataFrame, mailboxes: DataFrame, review_limit: int = 5
) -> DataFrame:
    """Report counts, 7-day spam rate and lowest-margin spam per active mailbox and day with spam."""
    group_keys = ["mailbox_id", "received_on"]
    scored = stage(
        scored.filter("mailbox_id IS NOT NULL").select(
            *group_keys,
            "msg_id",
            F.expr("verdict = 'spam' AS is_spam"),
            round_score(margin()).alias("margin"),
        ),
        "scored",
    )
    window_sql = "OVER (PARTITION BY mailbox_id ORDER BY received_on RANGE 6 PRECEDING)"
    daily_counts = (
        scored.groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS messages"), F.expr("count_if(is_spam) AS spam_messages")
        )
        .selectExpr(
            "*",
            f"sum(spam_messages) {window_sql} / sum(messages) {window_sql} AS spam_share_7d",
        )
    )
    review_candidates = (
        top_n_per_group(
            scored.filter("is_spam"), group_keys, ["margin", "msg_id"], review_limit
        )
        .groupBy(*group_keys)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, msg_id))).msg_id AS review_ids"
            )
        )
    )
    # Even a catch-all mailbox has one row per day after aggregation, so these joins are not skewed.
    return (
        daily_counts.join(review_candidates, group_keys)
        .join(mailboxes, "mailbox_id")
        .select(
            *group_keys,
            "address",
            "messages",
            "spam_messages",
            "spam_share_7d",
            "review_ids",
        )
    )
