"""Per-class term counts, the sufficient statistics for all count-based models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.labels import CLASSES
from mailsift.operators.lookup import Lookup, TableSize


def explode_tokens(records: DataFrame, end_marks: bool = False) -> DataFrame:
    """Explode ``tokens`` into ``term`` rows. ``end_marks`` appends a null term to each record."""
    if end_marks:
        return records.selectExpr(
            "*", "explode(array_append(tokens, NULL)) AS term"
        ).drop("tokens")
    # An inner explode would make Spark tokenize again just to filter out empty arrays.
    tokens = records.selectExpr("*", "explode_outer(tokens) AS term")
    return tokens.filter("term IS NOT NULL").drop("tokens")


def count_terms(
    records: DataFrame, *by: str, weight: str = "1", count_records: bool = False
) -> DataFrame:
    """Aggregate labelled ``tokens`` into ``term, spam_count, ham_count`` per ``by`` group.

    ``weight`` may name an integer column of record weights. With ``count_records``, each group
    gets an extra row with a null term that holds its record counts, which avoids a second pass.
    Tokens are partially aggregated before the shuffle, so a frequent term shuffles only one
    row per task.
    """
    tokens = explode_tokens(records, end_marks=count_records)
    return tokens.groupBy(*by, "term").agg(
        *(
            F.expr(f"sum(IF(label = '{label}', {weight}, 0)) AS {label}_count")
            for label in CLASSES
        )
    )


def merge_term_counts(*tables: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Union term count tables and sum the counts per ``by`` group and term."""
    dfs = (table.select(*by, "term", "spam_count", "ham_count") for table in tables)
    return (
        reduce(DataFrame.unionByName, dfs)
        .groupBy(*by, "term")
        .agg(*class_count_aggregates())
    )


def class_count_aggregates() -> list[Column]:
    """Return aggregates that sum ``spam_count`` and ``ham_count``."""
    return [F.expr(f"sum({label}_count) AS {label}_count") for label in CLASSES]


def filter_nonzero_terms(counts: DataFrame) -> DataFrame:
    """Keep terms with a positive count in at least one class."""
    return counts.filter("spam_count > 0 OR ham_count > 0")


def vocab_size_aggregates() -> list[Column]:
    """Return aggregates over term counts for ``spam_terms``, ``ham_terms`` and ``vocab_size``."""
    per_class = [
        f"count(term) FILTER (WHERE {name}_count > 0) AS {name}_terms"
        for name in CLASSES
    ]
    return [F.expr(expr) for expr in (*per_class, "count(term) AS vocab_size")]


def class_total_aggregates() -> list[Column]:
    """Return aggregates for per-class record and token totals over ``count_records`` output."""
    return [
        F.expr(
            f"coalesce(sum({label}_count) FILTER (WHERE term {cond}), 0) AS {label}_{metric}"
        )
        for metric, cond in (("records", "IS NULL"), ("tokens", "IS NOT NULL"))
        for label in CLASSES
    ]


def deduplicate_tokens(records: DataFrame) -> DataFrame:
    """Remove duplicates from each record's ``tokens``."""
    return records.withColumn("tokens", F.array_distinct("tokens"))


@dataclass(frozen=True)
class TermCounts:
    """A materialized term count table built with ``count_records``, and its per-class totals."""

    table: DataFrame
    records: dict[str, int]
    tokens: dict[str, int]
    distinct_terms: dict[str, int]
    size: TableSize

    @classmethod
    def measure(cls, table: DataFrame) -> TermCounts:
        """Compute the totals of ``table`` in one pass."""
        totals = table.agg(
            *class_total_aggregates(), *vocab_size_aggregates(), term_bytes()
        ).first()
        records, tokens, terms = (
            {label: totals[f"{label}_{metric}"] for label in CLASSES}
            for metric in ("records", "tokens", "terms")
        )
        return cls(
            table,
            records,
            tokens,
            terms,
            TableSize(totals.vocab_size, totals.term_bytes),
        )

    @property
    def terms(self) -> DataFrame:
        """The term counts, excluding the record count row."""
        return self.table.filter("term IS NOT NULL")

    @property
    def lookup(self) -> Lookup:
        """The term counts as a lookup table keyed by ``term``."""
        return Lookup(self.terms, ["term"], self.size)


def term_bytes() -> Column:
    """Return an aggregate for the total bytes of all terms, used to decide whether to broadcast."""
    return F.expr("coalesce(sum(octet_length(term)), 0) AS term_bytes")


def measure_variants(
    terms: DataFrame, variants: Mapping[int, str]
) -> tuple[Lookup, dict[int, tuple[int, int, int]]]:
    """Compute the vocabulary sizes of several models in one pass over a materialized term table.

    Each variant is a SQL template for a term's count in class ``{label}``. Returns the table as
    a lookup, and each variant's ``spam_terms, ham_terms, vocab_size``.
    """

    def build_size_aggregate(count_template: str) -> Column:
        spam, ham = (f"{count_template.format(label=label)} > 0" for label in CLASSES)
        return F.expr(
            f"struct(count_if({spam}), count_if({ham}), count_if({spam} OR {ham}))"
        )

    aggregates = (
        F.count("*"),
        term_bytes(),
        *map(build_size_aggregate, variants.values()),
    )
    num_rows, text_bytes, *sizes = terms.agg(*aggregates).first()
    return Lookup(terms, ["term"], TableSize(num_rows, text_bytes)), dict(
        zip(variants, map(tuple, sizes))
    )
