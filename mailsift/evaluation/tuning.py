"""Hyperparameter grid searches. Each counts terms once and evaluates the whole grid together."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from mailsift.evaluation.candidates import (
    CONFUSION_COUNTS_SCHEMA,
    ConfusionCounts,
    evaluate_candidates,
)
from mailsift.functions.hashing import string_hash
from mailsift.functions.text import split_at_spaces
from mailsift.labels import CLASSES, HAM, SPAM
from mailsift.models.hashed import HashedFeatures, HashedModel, require_both_classes
from mailsift.models.word import WordModel, WordStats
from mailsift.operators.counting import (
    class_total_aggregates,
    count_terms,
    measure_variants,
)
from mailsift.operators.lookup import Lookup, TableSize
from mailsift.operators.metrics import confusion_aggregates, with_accuracy
from mailsift.operators.scoring import LinearRule, score_candidates, sql_double
from mailsift.sources.scratch import stage
from mailsift.sources.tables import create_small_df

SMOOTHINGS = (0.1, 0.5, 1.0)
MIN_COUNTS = (1, 2, 5, 10)
BUCKET_COUNTS = (100, 1000, 10000, 262144)


def tune_word_model(
    records: DataFrame,
    eval_mail: DataFrame,
    model_path: str,
    min_counts: Sequence[int] = MIN_COUNTS,
    smoothings: Sequence[float] = SMOOTHINGS,
) -> DataFrame:
    """Run a grid search over pruning threshold and smoothing, and save the ``best`` model.

    Accuracy ties are broken by smallest model, then highest smoothing. Thresholds that prune
    all terms of a class are omitted from the result.
    """
    term_filters = {
        min_count: f"spam_count + ham_count >= {min_count:d}"
        for min_count in min_counts
    }
    variants = {
        min_count: f"IF({predicate}, {{label}}_count, 0)"
        for min_count, predicate in term_filters.items()
    }
    lookup, sizes = measure_variants(stage(count_terms(records), "terms"), variants)
    stats = {
        min_count: WordStats.of_sizes(*sizes[min_count]) for min_count in min_counts
    }

    grid = [
        params
        for params in product(min_counts, smoothings)
        if stats[params[0]].has_both_classes
    ]
    rules = [
        stats[min_count].margin_rule(alpha, variants[min_count])
        for min_count, alpha in grid
    ]
    results = dict(zip(grid, evaluate_candidates(eval_mail, lookup, rules)))
    best = max(grid, key=lambda params: (results[params].correct, params), default=None)
    if best:
        min_count, alpha = best
        pruned = lookup.table.filter(term_filters[min_count])
        pruned_by = {"min_count": min_count} if min_count > 1 else None
        WordModel.from_counts(
            pruned, path=model_path, smoothing=alpha, pruned_by=pruned_by
        )

    rows = (
        (*params, stats[params[0]].vocab_size, *results[params], params == best)
        for params in grid
    )
    schema = f"min_count int, smoothing double, vocab_size bigint, {CONFUSION_COUNTS_SCHEMA}, best boolean"
    return with_accuracy(create_small_df(records.sparkSession, rows, schema))


def tune_hashed_model(
    subjects: DataFrame,
    eval_mail: DataFrame,
    model_path: str,
    bucket_counts: Sequence[int] = BUCKET_COUNTS,
    smoothings: Sequence[float] = SMOOTHINGS,
) -> DataFrame:
    """Run a grid search over bucket count and smoothing, and save the ``best`` model.

    Both inputs must have a cleaned ``subject`` and a ``label``. Accuracy ties are broken by
    smallest model, then highest smoothing.
    """
    spark = subjects.sparkSession
    features = {buckets: HashedFeatures(buckets) for buckets in bucket_counts}
    records = _expand_by_bucket_count(subjects, bucket_counts)
    counts = stage(count_terms(records, "buckets", count_records=True), "bucket-counts")
    totals = (
        counts.filter(F.col("buckets") == bucket_counts[0])
        .agg(*class_total_aggregates())
        .first()
    )
    require_both_classes({label: totals[f"{label}_records"] for label in CLASSES})

    messages = _expand_by_bucket_count(
        eval_mail.select("msg_id", "label", "subject"), bucket_counts
    )
    lookup = Lookup(
        counts, ["buckets", "term"], TableSize(sum(bucket_counts) + len(bucket_counts))
    )
    rules = [
        _build_hashed_rule(totals, SPAM, a) - _build_hashed_rule(totals, HAM, a)
        for a in smoothings
    ]
    margins = score_candidates(messages, ["msg_id", "buckets"], lookup, rules)
    results = dict.fromkeys(product(bucket_counts, smoothings), ConfusionCounts())
    confusion_rows = (
        margins.groupBy("buckets", "candidate").agg(*confusion_aggregates()).collect()
    )
    for buckets, candidate, *confusion_values in confusion_rows:
        results[buckets, smoothings[candidate]] = ConfusionCounts(*confusion_values)

    best = max(
        results, key=lambda params: (results[params].correct, -params[0], params[1])
    )
    buckets, alpha = best
    best_counts = counts.filter(F.col("buckets") == buckets)
    HashedModel.from_counts(best_counts, features[buckets], alpha).save(
        spark, model_path
    )

    rows = (
        (*params, *confusion, params == best) for params, confusion in results.items()
    )
    schema = f"buckets int, smoothing double, {CONFUSION_COUNTS_SCHEMA}, best boolean"
    return with_accuracy(create_small_df(spark, rows, schema))


def _build_hashed_rule(totals: Row, label: str, alpha: float) -> LinearRule:
    """Build the hashed model's log score rule for records with a ``buckets`` column."""
    # The prior's denominator is the same for both classes, so it cancels out in the margin.
    return LinearRule(
        bias=sql_double(math.log(totals[f"{label}_records"] + alpha)),
        per_token=f"-ln({sql_double(totals[f'{label}_tokens'] / alpha)} + buckets)",
        weight=f"log1p({label}_count / {sql_double(alpha)})",
    )


def _expand_by_bucket_count(
    subjects: DataFrame, bucket_counts: Sequence[int]
) -> DataFrame:
    """Return one row per subject and ``buckets`` value, with word bucket indices as ``tokens``."""
    hashed = subjects.withColumn(
        "hashes", F.transform(split_at_spaces("subject"), string_hash)
    )
    return (
        hashed.withColumn("buckets", F.explode(F.lit(list(bucket_counts))))
        .selectExpr("*", "transform(hashes, hash -> pmod(hash, buckets)) AS tokens")
        .drop("subject", "hashes")
    )
