"""Reports on term importance, vocabulary growth and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.labels import CLASSES, HAM, SPAM
from mailsift.models.word import WordModel
from mailsift.operators.counting import TermCounts, deduplicate_tokens, explode_tokens
from mailsift.operators.lookup import CALENDAR_SIZE, Lookup
from mailsift.operators.ordering import top_n_per_group
from mailsift.sources.scratch import stage

# Chi-square critical value for one degree of freedom at p = 0.001.
CHI_SQUARE_THRESHOLD = 10.83


def top_terms(model: WordModel, count: int = 100) -> DataFrame:
    """Return the top terms per ``label`` by smoothed count ratio, with their weights."""
    class_terms = model.with_weights().selectExpr(
        "*",
        f"stack(2, '{SPAM}', spam_count, ham_count, '{HAM}', ham_count, spam_count)"
        " AS (label, own, other)",
    )
    order_by = [
        F.expr("(1 + own) / (1 + other)").desc(),
        F.expr("own + other").desc(),
        "term",
    ]
    return top_n_per_group(
        class_terms.filter("own > 0"), ["label"], order_by, count
    ).select(
        "label", "place", "term", "spam_count", "ham_count", "spam_weight", "ham_weight"
    )


def chi_square(
    doc_freqs: TermCounts, threshold: float = CHI_SQUARE_THRESHOLD
) -> DataFrame:
    """Test each term for independence from the class. Terms must be counted once per record."""
    n_spam = doc_freqs.records[SPAM]
    n_ham = doc_freqs.records[HAM]
    total = n_spam + n_ham
    # Decimals keep the difference exact where the products would overflow 64 bits.
    imbalance_sql = f"CAST(spam_count AS decimal(19)) * {n_ham} - CAST(ham_count AS decimal(19)) * {n_spam}"
    divisor_sql = f"double({n_spam}) * {n_ham} * containing * ({total} - containing)"
    return (
        doc_freqs.terms.selectExpr(
            "*", f"{imbalance_sql} AS imbalance", "spam_count + ham_count AS containing"
        )
        .selectExpr(
            "*",
            f"ifnull(try_divide({total} * pow(imbalance, 2), {divisor_sql}), 0) AS chi_square",
        )
        .selectExpr(
            "term",
            "spam_count AS spam_records",
            "ham_count AS ham_records",
            "chi_square",
            f"chi_square > {threshold} AS selected",
            f"IF(imbalance > 0, '{SPAM}', '{HAM}') AS leaning",
        )
    )


def vocabulary_growth(records: DataFrame) -> DataFrame:
    """Compute cumulative vocabulary sizes for each ``received_on`` date in the records.

    Each term is counted only on its first-seen date, so no term set is carried between
    days and the running sums process one row per date.
    """
    # A null sentinel term, grouped by date, preserves dates that have no new terms.
    first_seen = (
        explode_tokens(records, end_marks=True)
        .groupBy("term", F.expr("IF(term IS NULL, received_on, NULL)"))
        .agg(
            *(
                F.expr(f"min(received_on) FILTER (WHERE label = '{c}') AS {c}")
                for c in CLASSES
            ),
            F.expr("min(received_on) AS either"),
        )
        .unpivot("term", [*CLASSES, "either"], "first_in", "received_on")
        .filter("received_on IS NOT NULL")
    )
    daily_new_terms = first_seen.groupBy("received_on").agg(
        *(
            F.expr(f"count(term) FILTER (WHERE first_in = '{name}') AS {name}")
            for name in (*CLASSES, "either")
        )
    )
    return daily_new_terms.selectExpr(
        "received_on",
        "either AS new_terms",
        "sum(spam) OVER (ORDER BY received_on) AS spam_terms",
        "sum(ham) OVER (ORDER BY received_on) AS ham_terms",
        "sum(either) OVER (ORDER BY received_on) AS vocab_size",
    ).selectExpr("*", "try_divide(spam_terms, spam_terms + ham_terms) AS p_spam")


def compute_daily_drift(messages: DataFrame, terms: DataFrame) -> DataFrame:
    """Measure token distribution drift from the stored term counts per ``received_on`` date.

    ``divergence`` is the Jensen-Shannon divergence in bits. It is 1 for disjoint vocabularies,
    and each shared term lowers it. Each day therefore only needs its own terms, which avoids
    scanning the full vocabulary per day.
    """
    daily_term_counts = stage(
        messages.selectExpr(
            "received_on", "posexplode_outer(tokens) AS (position, term)"
        )
        .groupBy("received_on", "term")
        .agg(
            F.expr("count(term) AS uses"),
            # Exactly one row per message matches, so these sum to the message count.
            F.expr("count_if(ifnull(position, 0) = 0) AS openings"),
        ),
        "day-terms",
    )
    daily_totals = daily_term_counts.groupBy("received_on").agg(
        F.expr("sum(uses) AS token_count")
    )
    baseline_counts = terms.selectExpr("term", "spam_count + ham_count AS trained")
    baseline_total = baseline_counts.agg(F.sum("trained")).first()[0] or 0

    # Each term has at most one row per day, so this join needs no skew handling.
    term_probs = (
        Lookup(daily_totals, ["received_on"], CALENDAR_SIZE)
        .attach(daily_term_counts.join(baseline_counts, "term", "left"))
        .selectExpr(
            "*",
            "try_divide(uses, token_count) AS p",
            f"try_divide(trained, {baseline_total}) AS q",
        )
    )
    overlap_sql = "ifnull(sum(p * log2(p / (p + q)) + q * log2(q / (p + q))), 0)"
    return term_probs.groupBy("received_on").agg(
        F.expr("sum(openings) AS messages"),
        F.expr("sum(uses) AS token_count"),
        F.expr("sum(IF(trained IS NULL, uses, 0)) AS unknown_tokens"),
        F.expr("count(term) FILTER (WHERE trained IS NULL) AS unknown_terms"),
        F.expr(
            f"IF(sum(uses) > 0, greatest(0, 1 + {overlap_sql} / 2), NULL) AS divergence"
        ),
    )


def emerging_terms(
    messages: DataFrame, terms: DataFrame, min_messages: int = 3
) -> DataFrame:
    """Find tokens that are missing from ``terms`` but occur in at least ``min_messages`` messages.

    ``messages`` must have a ``received_on`` date and a nullable ``label``.
    """
    return (
        explode_tokens(deduplicate_tokens(messages))
        .groupBy("term")
        .agg(
            F.expr("min(received_on) AS first_seen_on"),
            F.expr("count(*) AS messages"),
            *(
                F.expr(f"count_if(label = '{label}') AS reported_{label}")
                for label in CLASSES
            ),
        )
        .filter(F.col("messages") >= min_messages)
        .join(terms, "term", "left_anti")
    )
