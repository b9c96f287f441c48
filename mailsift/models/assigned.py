"""Classify each message with the model file assigned to its mailbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.models.word import MESSAGE_KEY, STAT_COLUMNS
from mailsift.models.word_sets import WordModelSet
from mailsift.operators import model_files
from mailsift.operators.lookup import Lookup
from mailsift.operators.mailboxes import with_mailbox
from mailsift.operators.scoring import unknown_tokens
from mailsift.sources.scratch import stage

RESULT_COLUMNS = ("unknown_tokens", "log_spam", "log_ham", "verdict")


def score_by_mailbox(
    messages: DataFrame, mailboxes: DataFrame, files: DataFrame
) -> DataFrame:
    """Score messages, replacing ``tokens`` with ``model_id``, ``status`` and ``RESULT_COLUMNS``.

    ``status`` is ok, or the reason the results are null: no_model, bad_model or no_subject.
    """
    assigned_messages = with_mailbox(messages, mailboxes, "model_id")
    used_ids = mailboxes.select("model_id").distinct()
    used_ids_lookup = Lookup.measured(stage(used_ids, "models-in-use"), "model_id")
    status = (
        F.when(F.isnull("usable"), "no_model")
        .when(~F.col("usable"), "bad_model")
        .when(F.isnull("token_count"), "no_subject")
        .otherwise("ok")
    )
    return (
        _parse_model_set(used_ids_lookup.matching(files))
        .score(assigned_messages, MESSAGE_KEY, [unknown_tokens()])
        .withColumn("status", status)
        .selectExpr(
            *messages.drop("tokens").columns,
            "model_id",
            "status",
            *(f"IF(status = 'ok', {name}, NULL) AS {name}" for name in RESULT_COLUMNS),
        )
    )


def _parse_model_set(files: DataFrame) -> WordModelSet:
    """Parse the files into one model set, with a ``usable`` flag in each model's statistics."""
    parsed = model_files.parse_headers(files)
    stats = parsed.selectExpr(
        "model_id", *STAT_COLUMNS, "header_problem IS NULL AS usable"
    )
    terms = model_files.model_terms(model_files.usable(parsed))
    return WordModelSet(
        Lookup.measured(stage(terms, "terms"), "model_id", "term"),
        Lookup.measured(stage(stats, "stats"), "model_id"),
    )
