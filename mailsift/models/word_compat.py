"""Term counting and float32 scoring for the legacy-compatible (compat) word model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import trim_blanks
from mailsift.functions.verdicts import spam_if
from mailsift.labels import CLASSES
from mailsift.operators.counting import count_terms, class_count_aggregates
from mailsift.operators.lookup import Lookup
from mailsift.operators.scoring import aggregate_tokens, sql_double


def count_compat_terms(records: DataFrame) -> DataFrame:
    """Count trimmed tokens, with the number of untrimmed variants of each in ``spellings``.

    The legacy vocabulary size counts untrimmed variants, so it can exceed the number of terms.
    """
    by_trimmed_term = count_terms(records).groupBy(trim_blanks("term").alias("term"))
    return by_trimmed_term.agg(
        *class_count_aggregates(), F.expr("count(*) AS spellings")
    )


def add_float_scores(
    records: DataFrame,
    keys: Sequence[str],
    terms: Lookup,
    stats: Mapping[str, float],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Add ``score_spam``, ``score_ham`` and ``verdict``, multiplying floats in token order.

    Rounding and underflow depend on the order, so each record's counts are collected and
    sorted by position first; the array is bounded by the length of one subject. After a few
    dozen tokens both products underflow to 0, which gives a ham verdict.
    """
    sorted_counts = F.expr(
        "sort_array(collect_list(struct(position, spam_count, ham_count))"
        " FILTER (WHERE position IS NOT NULL)) AS _counts"
    )
    known_terms = terms.select("spam_count", "ham_count", F.expr("true AS known"))
    aggregated = aggregate_tokens(records, keys, known_terms, [sorted_counts, *extra])
    scored = aggregated.withColumns(
        {f"score_{label}": _probability_product(label, stats) for label in CLASSES}
    )
    return scored.withColumn("verdict", spam_if(F.expr("score_spam > score_ham"))).drop(
        "_counts"
    )


def _probability_product(label: str, stats: Mapping[str, float]) -> Column:
    divisor = stats[f"{label}_terms"] + stats["vocab_size"]
    # Spark divides floats as doubles; casting back to float gives the exact float32 quotient.
    factor = f"float(float(1 + ifnull(token.{label}_count, 0)) / float({divisor}))"
    product = f"aggregate(_counts, float(1), (product, token) -> product * {factor})"
    prior = f"float({sql_double(stats[f'p_{label}'])})"
    return F.expr(f"IF(token_count IS NULL, NULL, {prior} * {product})")
