"""Score token arrays against a term table: explode, join, and aggregate per record."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.verdicts import verdict_from_margin, margin
from mailsift.labels import CLASSES
from mailsift.operators.lookup import Lookup

_FIXED_WIDTH_TYPES = {
    "boolean",
    "int",
    "bigint",
    "float",
    "double",
    "date",
    "timestamp_ntz",
}


@dataclass(frozen=True)
class LinearRule:
    """A linear score: ``bias + token_count * per_token``, plus ``weight`` for each known token.

    All three fields are SQL expressions. ``weight`` is evaluated against the term table, and
    the other two against the record.
    """

    bias: str
    per_token: str
    weight: str

    def __sub__(self, other: LinearRule) -> LinearRule:
        return LinearRule(
            f"({self.bias}) - ({other.bias})",
            f"({self.per_token}) - ({other.per_token})",
            f"({self.weight}) - ({other.weight})",
        )


def sql_double(value: float) -> str:
    """Format a number as an exact SQL double literal; without ``D``, Spark parses a decimal."""
    return f"{float(value)!r}D"


def aggregate_tokens(
    records: DataFrame, keys: Sequence[str], terms: Lookup, aggregates: Sequence[Column]
) -> DataFrame:
    """Replace each record's ``tokens`` with ``token_count`` and the given aggregates.

    The aggregates run over one row per token, with its ``position``, its ``term`` and the columns
    of ``terms``. Records without tokens are preserved. ``keys`` must uniquely identify a record.
    Short strings are cheaper to group by than to aggregate, so ``label`` is also used as a
    grouping key when present.

    Other columns are passed through on the first token's row only, which avoids both a join and
    copying a long subject for every token. No shuffle is needed if the records are already
    partitioned by a key and the terms are broadcast.
    """
    if "label" in records.columns and "label" not in keys:
        keys = [*keys, "label"]
    counted_df = records.withColumn("token_count", F.array_size("tokens"))
    passthrough = {
        name: dtype
        for name, dtype in counted_df.dtypes
        if name not in (*keys, "tokens")
    }
    tokens = counted_df.selectExpr(
        "*", "posexplode_outer(tokens) AS (position, term)"
    ).selectExpr(
        *(f"`{name}`" for name in (*keys, "position", "term")),
        *(f"IF(position > 0, NULL, `{name}`) AS `{name}`" for name in passthrough),
    )
    passthrough_aggs = (
        _single_non_null_value(name, dtype) for name, dtype in passthrough.items()
    )
    return terms.attach(tokens).groupBy(*keys).agg(*passthrough_aggs, *aggregates)


def sum_weights(
    records: DataFrame,
    keys: Sequence[str],
    terms: Lookup,
    rules: Mapping[str, LinearRule],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Add one column per rule with the sum of the record's term weights, using a single lookup.

    ``extra_aggs`` are additional aggregates for ``aggregate_tokens``. They can reference
    ``known``, which is true for tokens found in ``terms`` and null otherwise.
    """
    weights = [F.expr(f"{rule.weight} AS _{name}") for name, rule in rules.items()]
    sums = [F.expr(f"sum(_{name}) AS {name}") for name in rules]
    weight_lookup = terms.select(*weights, F.expr("true AS known"))
    return aggregate_tokens(records, keys, weight_lookup, [*sums, *extra_aggs])


def finalize_scores(sums_df: DataFrame, rules: Mapping[str, LinearRule]) -> DataFrame:
    """Convert each rule's weight sum to its final score, or null if ``token_count`` is null."""
    return sums_df.withColumns(
        {
            name: F.expr(
                f"({rule.bias}) + token_count * ({rule.per_token}) + ifnull({name}, 0)"
            )
            for name, rule in rules.items()
        }
    )


def add_linear_scores(
    records: DataFrame,
    keys: Sequence[str],
    terms: Lookup,
    rules: Mapping[str, LinearRule],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Add one score column per rule. See ``sum_weights`` for ``extra_aggs``."""
    return finalize_scores(sum_weights(records, keys, terms, rules, extra_aggs), rules)


def build_class_rules(
    rule_factory: Callable[[str], LinearRule],
) -> dict[str, LinearRule]:
    """Build the ``log_spam`` and ``log_ham`` rules by calling ``rule_factory`` for each label."""
    return {f"log_{label}": rule_factory(label) for label in CLASSES}


def with_verdict(scored_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column derived from ``log_spam`` and ``log_ham``."""
    return scored_df.withColumn("verdict", verdict_from_margin(margin()))


def score_candidates(
    records: DataFrame, keys: Sequence[str], terms: Lookup, rules: Sequence[LinearRule]
) -> DataFrame:
    """Return a verdict row per record and margin rule, with the rule's index as ``candidate``."""
    margin_rules = {f"margin_{index}": rule for index, rule in enumerate(rules)}
    return (
        add_linear_scores(records, keys, terms, margin_rules)
        .select("*", F.posexplode(F.array(*margin_rules)).alias("candidate", "margin"))
        .drop(*margin_rules)
        .withColumn("verdict", verdict_from_margin(F.col("margin")))
    )


def unknown_tokens() -> Column:
    """Return an aggregate for ``extra_aggs`` that counts a record's out-of-vocabulary tokens."""
    return F.expr("CAST(count(term) - count(known) AS int) AS unknown_tokens")


def _single_non_null_value(name: str, dtype: str) -> Column:
    """Return an aggregate that selects a column's only non-null value in each group."""
    if dtype in _FIXED_WIDTH_TYPES:
        return F.expr(f"first(`{name}`) IGNORE NULLS AS `{name}`")
    # For strings and arrays, ``first`` would copy the value again for every subsequent row.
    return F.expr(f"get(collect_list(`{name}`), 0) AS `{name}`")
