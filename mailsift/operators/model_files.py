"""Operators for word models in the text exchange format, as ``model_id, model_text`` rows.

Files are exploded into one row per line, so even a very large model is partitioned by term
across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import split_lines
from mailsift.labels import CLASSES
from mailsift.operators.counting import filter_nonzero_terms, class_count_aggregates
from mailsift.operators.lookup import Lookup
from mailsift.sources.model_text import (
    MAX_COUNT,
    HEADER_FIELDS,
    SEPARATOR,
    SIZE_FIELDS,
    format_header,
    is_term_line,
    last_count_aggregates,
    term_line,
    term_lines,
    parse_header,
    parse_term_lines,
)
from mailsift.sources.scratch import stage


def parse_headers(files: DataFrame) -> DataFrame:
    """Add each file's header fields and ``header_problem``, which is null for a valid header."""
    return parse_header(
        files, F.split("model_text", r"\r\n|\r|\n", len(HEADER_FIELDS) + 1)
    )


def usable(parsed: DataFrame) -> DataFrame:
    """Keep the rows from ``parse_headers`` with a valid header."""
    return parsed.filter("header_problem IS NULL")


def unusable(parsed: DataFrame) -> DataFrame:
    """Keep the rows from ``parse_headers`` with an invalid header."""
    return parsed.filter("header_problem IS NOT NULL")


def body_lines(files: DataFrame) -> DataFrame:
    """Return ``model_id, line_no, line`` for each line after the header."""
    lines = files.select(
        "model_id", F.posexplode(split_lines("model_text")).alias("index", "line")
    )
    body = lines.filter(f"index >= {len(HEADER_FIELDS)}")
    return body.selectExpr("model_id", "index + 1 AS line_no", "line")


def model_terms(files: DataFrame) -> DataFrame:
    """Return ``model_id, term, spam_count, ham_count``, using the last line for each term."""
    return (
        term_lines(body_lines(files))
        .groupBy("model_id", "term")
        .agg(*last_count_aggregates("line_no"))
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Return import rejects with a ``reason``: invalid models and malformed lines of valid ones."""
    line = F.col("line")
    reason = (
        F.when(line == "", "blank line")
        .when(line.startswith(SEPARATOR), "empty term")
        .when(F.array_size(F.split(line, SEPARATOR)) < 3, "too few fields")
        .otherwise("invalid count")
    )
    invalid_lines = (
        body_lines(usable(parsed)).filter(~is_term_line()).withColumn("reason", reason)
    )
    invalid_models = unusable(parsed).selectExpr("model_id", "header_problem AS reason")
    return invalid_lines.unionByName(invalid_models, allowMissingColumns=True)


def validate(files: DataFrame) -> DataFrame:
    """Return one row of validation results per file. Never fails on malformed content.

    ``sizes_match`` indicates whether a usable model's header is consistent with its term lines.
    """
    conflict = F.expr(
        "min(spam_count) < max(spam_count) OR min(ham_count) < max(ham_count)"
    )
    term_stats = (
        parse_term_lines(body_lines(files))
        .groupBy("model_id", "term")
        .agg(
            F.expr("count(*) AS lines"),
            conflict.alias("conflict"),
            *last_count_aggregates("line_no"),
        )
    )
    model_stats = term_stats.groupBy("model_id").agg(
        F.expr("sum(lines) AS body_lines"),
        F.expr("sum(lines) FILTER (WHERE term IS NULL) AS bad_lines"),
        F.expr("count(term) AS terms"),
        F.expr("count_if(conflict) AS conflicting_terms"),
        F.expr("count_if(spam_count > 0) AS in_spam"),
        F.expr("count_if(ham_count > 0) AS in_ham"),
    )
    sizes_match = "spam_terms = in_spam AND ham_terms = in_ham AND vocab_size = terms"
    return (
        parse_headers(files)
        .join(model_stats, "model_id", "left")
        .fillna(0, model_stats.drop("model_id").columns)
        .selectExpr(
            "model_id",
            "header_problem IS NULL AS usable",
            "body_lines",
            "bad_lines",
            "terms",
            "conflicting_terms",
            f"IF(header_problem IS NULL, {sizes_match}, NULL) AS sizes_match",
        )
    )


def merge_file_counts(files: DataFrame) -> DataFrame:
    """Sum term counts across files and count the ``models`` that contain each term."""
    terms = model_terms(files)
    return filter_nonzero_terms(
        terms.groupBy("term").agg(
            *class_count_aggregates(), F.expr("count(*) AS models")
        )
    )


def build_refreshed_lines(
    parsed: DataFrame, new_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add per-model ``new_counts`` to usable files and return their ``model_id, place, line``.

    The header is a single row with the lowest ``place``. Its declared sizes are incremented by
    the number of terms new to each class or to the file. A model with a value that overflows the
    format produces no lines; the second DataFrame holds its ``model_id`` and the ``reason``.
    """
    count_cols = [f"{label}_count" for label in CLASSES]
    existing = model_terms(parsed).withColumnsRenamed(
        {name: f"old_{name}" for name in count_cols}
    )
    terms = existing.join(new_counts, ["model_id", "term"], "full").selectExpr(
        "model_id",
        "term",
        *(
            f"ifnull(old_{name}, 0) + ifnull({name}, 0) AS {name}"
            for name in count_cols
        ),
        *(
            f"ifnull(old_{c}_count, 0) = 0 AND {c}_count > 0 AS new_{c}_terms"
            for c in CLASSES
        ),
        "old_spam_count IS NULL AS new_vocab_size",
    )
    terms = stage(terms, "refreshed-terms")
    model_stats = terms.groupBy("model_id").agg(
        *(F.expr(f"count_if(new_{name}) AS new_{name}") for name in SIZE_FIELDS),
        *(F.expr(f"max({name}) AS {name}") for name in count_cols),
    )
    overflow_reasons = (
        F.when(F.col(name) > MAX_COUNT, F.format_string(f"{name} would be %d", name))
        for name in (*SIZE_FIELDS, *count_cols)
    )
    headers = (
        parsed.select("model_id", *SIZE_FIELDS)
        .join(model_stats, "model_id")
        .withColumns({name: F.expr(f"{name} + new_{name}") for name in SIZE_FIELDS})
        .select("model_id", *SIZE_FIELDS, F.coalesce(*overflow_reasons).alias("reason"))
    )
    headers = stage(headers, "new-headers")
    valid_headers = headers.filter("reason IS NULL")
    priors = {
        f"p_{c}": F.expr(f"{c}_terms / (spam_terms + ham_terms)") for c in CLASSES
    }
    header_lines = valid_headers.withColumns(priors).select(
        "model_id", F.lit(0), format_header()
    )
    body = Lookup.measured(valid_headers.select("model_id"), "model_id").matching(terms)
    lines = header_lines.union(body.select("model_id", F.lit(1), term_line()))
    reason = F.concat("reason", F.lit(", which a model file cannot hold")).alias(
        "reason"
    )
    rejected_models = headers.filter("reason IS NOT NULL").select("model_id", reason)
    return lines.toDF("model_id", "place", "line"), rejected_models
