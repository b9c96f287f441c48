"""Evaluate multiple candidate models in a single pass over labelled mail."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from mailsift.models.word import MESSAGE_KEY
from mailsift.operators.lookup import Lookup
from mailsift.operators.metrics import confusion_aggregates
from mailsift.operators.scoring import LinearRule, score_candidates

CONFUSION_COUNTS_SCHEMA = "tp bigint, fn bigint, fp bigint, tn bigint"


class ConfusionCounts(NamedTuple):
    """Confusion matrix counts for one candidate model."""

    tp: int = 0
    fn: int = 0
    fp: int = 0
    tn: int = 0

    @property
    def correct(self) -> int:
        """The number of correct predictions."""
        return self.tp + self.tn


def evaluate_candidates(
    eval_mail: DataFrame, term_lookup: Lookup, rules: Sequence[LinearRule]
) -> list[ConfusionCounts]:
    """Return confusion counts for each margin rule on messages with ``msg_id, label, tokens``."""
    if not rules:
        return []
    messages = eval_mail.select("msg_id", "label", "tokens")
    margins = score_candidates(messages, MESSAGE_KEY, term_lookup, rules)
    rows = margins.groupBy("candidate").agg(*confusion_aggregates()).collect()
    by_candidate = {candidate: ConfusionCounts(*counts) for candidate, *counts in rows}
    return [
        by_candidate.get(candidate, ConfusionCounts())
        for candidate in range(len(rules))
    ]
