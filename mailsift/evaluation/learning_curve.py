"""Learning curve for the word model: accuracy by amount of recent training mail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.evaluation.candidates import CONFUSION_COUNTS_SCHEMA, evaluate_candidates
from mailsift.labels import CLASSES
from mailsift.models.word import WordStats
from mailsift.operators.counting import measure_variants, explode_tokens
from mailsift.operators.metrics import with_accuracy
from mailsift.operators.ordering import rank_globally
from mailsift.operators.records import filter_labeled, build_training_records
from mailsift.sources.scratch import stage
from mailsift.sources.tables import create_small_df

DEFAULT_PERCENTAGES = (5, 10, 25, 50, 100)

_SCHEMA = f"train_pct int, train_messages bigint, vocab_size bigint, {CONFUSION_COUNTS_SCHEMA}"


def compute_learning_curve(
    train_mail: DataFrame,
    eval_mail: DataFrame,
    percentages: Sequence[int] = DEFAULT_PERCENTAGES,
) -> DataFrame:
    """For each percentage N, train on the most recent N% of mail and evaluate on ``eval_mail``.

    Terms are counted for all subsets in a single pass, with a pair of count columns per subset.
    Subsets that are missing a class are omitted from the result.
    """
    train_mail = filter_labeled(train_mail)
    total, recency_filters = _build_recency_filters(train_mail, percentages)
    flags = (
        predicate.alias(f"within_{pct}") for pct, predicate in recency_filters.items()
    )
    tokens = explode_tokens(
        build_training_records(train_mail.select("label", *flags, "raw"))
    )
    count_aggs = (
        F.expr(f"count_if(within_{pct} AND label = '{label}') AS {label}_{pct}")
        for pct in percentages
        for label in CLASSES
    )
    term_counts = stage(tokens.groupBy("term").agg(*count_aggs), "terms")

    variants = {pct: f"{{label}}_{pct}" for pct in percentages}
    lookup, sizes = measure_variants(term_counts, variants)
    stats = {pct: WordStats.of_sizes(*sizes[pct]) for pct in percentages}
    valid_pcts = [pct for pct in percentages if stats[pct].has_both_classes]
    rules = [stats[pct].margin_rule(count=variants[pct]) for pct in valid_pcts]
    rows = (
        (pct, total * pct // 100, stats[pct].vocab_size, *confusion)
        for pct, confusion in zip(
            valid_pcts, evaluate_candidates(eval_mail, lookup, rules)
        )
    )
    return with_accuracy(create_small_df(train_mail.sparkSession, rows, _SCHEMA))


def _build_recency_filters(
    mail: DataFrame, percentages: Sequence[int]
) -> tuple[int, dict[int, Column]]:
    """Return the message count and, for each percentage N, a predicate for the most recent N%.

    Only timestamps and ids are ranked. The oldest message in each subset is used as its cutoff,
    which avoids joining the ranks back to the mail.
    """
    cutoff_ranks_sql = ", ".join(f"places * {pct:d} DIV 100" for pct in percentages)
    cutoffs = (
        rank_globally(
            mail.select("received_at", "msg_id"),
            [F.desc("received_at"), F.desc("msg_id")],
        )
        .filter(f"place IN ({cutoff_ranks_sql})")
        .selectExpr("places", "place", "string(received_at) AS received_at", "msg_id")
        .collect()
    )
    total = cutoffs[0].places if cutoffs else 0
    predicates = {
        row.place: F.struct("received_at", "msg_id")
        >= F.struct(
            F.lit(row.received_at).cast("timestamp_ntz"), F.lit(row.msg_id).cast("long")
        )
        for row in cutoffs
    }
    return total, {
        pct: predicates.get(total * pct // 100, F.lit(False)) for pct in percentages
    }
