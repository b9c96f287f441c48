"""Point-in-time scoring of each message against the word model as of its arrival.

Historical models are never materialized. A term's count at a given time is its current count minus
all changes from that time on. Current counts, changes and term lookups are therefore sorted
together, newest first, and one running sum gives each lookup its as-of count. To mitigate skew, hot
terms are partitioned into time *periods*, so even a term in every message is spread over many
tasks. The same pass finds the changes that affect the model's three vocabulary sizes, which are
then computed as running totals over the messages.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.times import epoch_minutes
from mailsift.labels import CLASSES
from mailsift.models.word import WordModel, build_word_rule
from mailsift.operators.counting import merge_term_counts, explode_tokens
from mailsift.operators.ordering import with_running_totals
from mailsift.operators.scoring import (
    LinearRule,
    finalize_scores,
    build_class_rules,
    with_verdict,
)
from mailsift.session import parallelism

_COUNT_COLUMNS = [f"{label}_count" for label in CLASSES]

# SQL predicates for whether a term counts toward each vocabulary size, given its class counts.
_SIZE_PREDICATES = {
    "spam_terms": "{spam} > 0",
    "ham_terms": "{ham} > 0",
    "vocab_size": "{spam} > 0 OR {ham} > 0",
}

_EPOCH_SECONDS_SQL = "ifnull(bigint(time - TIMESTAMP_NTZ '1970-01-01'), 0)"
_HOT_TERMS_PER_TASK = 4
# Fraction of rows sampled to choose hot terms and period boundaries. Does not affect results.
_SAMPLE_FRACTION = 1 / 16


def score_as_of(model: WordModel, changes: DataFrame, messages: DataFrame) -> DataFrame:
    """Score materialized ``messages`` (``msg_id, received_at, tokens``) as of their arrival.

    ``changes`` holds the count deltas per ``time`` and ``term`` that produced ``model``; those
    before the earliest message are not read. Each message is scored using only changes strictly
    before its ``received_at``. The output includes the vocabulary sizes at that time and, unless
    a class was empty, the scores and verdict.
    """
    earliest = messages.selectExpr("string(min(received_at))").first()[0]
    recent_changes = changes.filter(
        F.col("time") >= F.lit(earliest).cast("timestamp_ntz")
    )
    rules = build_class_rules(_build_class_rule)
    sums = _sums(_with_counts_as_of(model, recent_changes, messages), rules)

    message_rows = messages.selectExpr(
        "*", "array_size(tokens) AS token_count", "true AS _message"
    )
    join_condition = F.expr(
        "_asks = _message AND _time = received_at AND _asker <=> msg_id"
    )
    timeline = message_rows.drop("tokens").join(sums, join_condition, "full")
    scored = finalize_scores(_with_sizes_as_of(model, timeline), rules)
    keys = ["msg_id", "received_at"]
    passthrough_columns = (
        f"`{name}`" for name in messages.drop(*keys, "tokens").columns
    )
    return with_verdict(
        scored.select(*keys, *passthrough_columns, *_SIZE_PREDICATES, *rules)
    )


def _build_term_events(changes: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the negated changes with one zero-count lookup event per token, flagged by ``asks``."""
    negated = changes.selectExpr(
        "term", "time", "false asks", *(f"-{c} {c}" for c in _COUNT_COLUMNS)
    )
    lookups = explode_tokens(
        messages.selectExpr("msg_id", "received_at time", "true asks", "tokens")
    )
    lookups = lookups.filter("time IS NOT NULL").withColumns(
        dict.fromkeys(_COUNT_COLUMNS, F.lit(0))
    )
    return negated.unionByName(lookups, allowMissingColumns=True)


def _with_counts_as_of(
    model: WordModel, changes: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return term events with the counts just before each as ``spam_then`` and ``ham_then``."""
    newest_first = (
        Window.partitionBy("term", "period")
        .orderBy(F.desc_nulls_first("time"), "asks")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_counts = {
        f"{label}_then": F.sum(f"{label}_count").over(newest_first) for label in CLASSES
    }
    return (
        _partition_events_by_period(model, changes, messages)
        .withColumns(as_of_counts)
        .filter("time IS NOT NULL")
    )


def _partition_events_by_period(
    model: WordModel, changes: DataFrame, messages: DataFrame
) -> DataFrame:
    """Assign each term event a ``period``, adding null-time rows that sum to period-end counts."""
    spark = messages.sparkSession
    sample = _build_term_events(
        *(df.sample(_SAMPLE_FRACTION, seed=0) for df in (changes, messages))
    )
    hot_terms, boundaries = _find_hot_terms_and_boundaries(sample, parallelism(spark))
    is_hot = F.col("term").isin(hot_terms)
    num_periods = len(boundaries) - 1
    events = (
        Bucketizer(splits=boundaries, inputCol="second", outputCol="period")
        .transform(
            _build_term_events(changes, messages).withColumn(
                "second", F.expr(_EPOCH_SECONDS_SQL)
            )
        )
        .withColumn(
            "period", F.when(is_hot, F.col("period")).otherwise(0).cast("bigint")
        )
        .drop("second")
    )

    term_periods = F.sequence(F.lit(0), F.when(is_hot, num_periods - 1).otherwise(0))
    current_counts = model.lookup.table.withColumn("period", F.explode(term_periods))
    zero_counts = (
        spark.range(num_periods, numPartitions=1)
        .select(
            "id", F.explode(F.lit(hot_terms).cast("array<string>")), F.lit(0), F.lit(0)
        )
        .toDF("period", "term", *_COUNT_COLUMNS)
    )
    newest_first = Window.partitionBy("term").orderBy(F.desc("period"))
    offsets = merge_term_counts(
        zero_counts, events.filter(is_hot & ~F.col("asks")), by=("period",)
    ).withColumns(
        {name: F.sum(name).over(newest_first) - F.col(name) for name in _COUNT_COLUMNS}
    )
    return events.unionByName(
        current_counts.unionByName(offsets), allowMissingColumns=True
    )


def _find_hot_terms_and_boundaries(
    events: DataFrame, num_tasks: int
) -> tuple[list[str], list[float]]:
    """Estimate the most frequent terms and the event-time quantile boundaries in epoch seconds."""
    top_k = _HOT_TERMS_PER_TASK * num_tasks
    hot_terms, boundaries = events.agg(
        F.expr(f"approx_top_k(term, {top_k}, {8 * top_k}).item"),
        F.percentile_approx(
            F.expr(_EPOCH_SECONDS_SQL), [i / num_tasks for i in range(num_tasks)]
        ),
    ).first()
    return hot_terms or [], [-math.inf, *sorted(set(boundaries or [0])), math.inf]


def _sums(counts: DataFrame, rules: dict[str, LinearRule]) -> DataFrame:
    """Sum term weights per message and vocabulary size deltas per change timestamp."""
    before = {label: f"{label}_then" for label in CLASSES}
    after = {label: f"{label}_then - {label}_count" for label in CLASSES}
    size_deltas = {
        name: F.expr(
            f"int({predicate.format(**after)}) - int({predicate.format(**before)})"
        )
        for name, predicate in _SIZE_PREDICATES.items()
    }
    weight_sums = (
        F.expr(f"sum({rule.weight}) AS {name}") for name, rule in rules.items()
    )
    return (
        counts.withColumns(size_deltas)
        .filter(" OR ".join(["asks", *(f"{name} != 0" for name in size_deltas)]))
        .withColumns({f"{label}_count": F.col(name) for label, name in before.items()})
        .groupBy("time", "msg_id", "asks")
        .agg(*weight_sums, *(F.sum(name).alias(name) for name in size_deltas))
        .withColumnsRenamed({"time": "_time", "msg_id": "_asker", "asks": "_asks"})
    )


def _with_sizes_as_of(model: WordModel, timeline: DataFrame) -> DataFrame:
    """Return the message rows with the vocabulary sizes just before ``received_at``, if set."""
    event_time = "ifnull(received_at, _time)"
    order_by = [F.expr(event_time), F.desc_nulls_last("_message")]
    totals = with_running_totals(
        timeline,
        F.zeroifnull(epoch_minutes(event_time)),
        order_by,
        list(_SIZE_PREDICATES),
    )
    sizes = {
        name: f"{getattr(model.stats, name)}L - ifnull({name}_total, 0) + {name}_before"
        for name in _SIZE_PREDICATES
    }
    return totals.filter("_message").withColumns(
        {
            name: F.expr(f"IF(received_at IS NULL, NULL, {size})")
            for name, size in sizes.items()
        }
    )


def _build_class_rule(label: str) -> LinearRule:
    prior = f"IF(spam_terms > 0 AND ham_terms > 0, {label}_terms / (spam_terms + ham_terms), NULL)"
    return build_word_rule(prior, f"{label}_terms", "vocab_size", f"{label}_count")
