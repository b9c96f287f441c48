"""Tests for vocabulary divergence between sources."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mailsift.llm import SourceDivergence, queries, queries_sql
from mailsift.llm.run_columns import RunLengthColumn, cluster_term_positions
from mailsift.llm.source_divergence import smoothed_share
from mailsift.sources.tables import create_small_df
from tests.llm.support import (
    documents,
    make_edge_case_texts,
    get_executed_plan,
    generate_words,
    run_sql,
)
from tests.support.compare import assert_same_rows


def brute_force_divergence(rows: list[tuple], top_terms: int = 200) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    results = []
    for _, text, lang, source in rows:
        lowered = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or ""][source or ""].update(terms)
        doc_freq[lang or ""].update(set(terms))

    def compute_shares(term_counts: Counter, vocab: list[str]) -> dict[str, int]:
        denominator = sum(term_counts[term] + 1 for term in vocab)
        return {
            term: 1 + 10**9 * (term_counts[term] + 1) // denominator for term in vocab
        }

    def rank_by_value(values: dict[str, int]) -> list[tuple]:
        items = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [(item, values[item], rank) for rank, item in enumerate(items, start=1)]

    for lang, sources in counts.items():
        vocab = [term for term, count in doc_freq[lang].items() if count >= 3]
        baseline = compute_shares(sum(sources.values(), Counter()), vocab)
        shares = {
            source: compute_shares(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        for source, p in shares.items():
            others = {name: q for name, q in shares.items() if name != source}
            pairs = {
                n: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for n, q in others.items()
            }
            overrepresented = [
                term
                for term in vocab
                if sources[source][term] and p[term] > baseline[term]
            ]
            terms = {
                term: (p[term] - baseline[term]) ** 2 // baseline[term]
                for term in overrepresented
            }
            results += [(lang, source, "pair", *row) for row in rank_by_value(pairs)]
            results += [
                (lang, source, "term", *row) for row in rank_by_value(terms)[:top_terms]
            ]
    return results


def test_query_matches_sql_and_limits_terms_before_shuffle(spark, sample_dir):
    actual = queries.source_divergences(spark, sample_dir)
    assert actual.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert [dtype for _, dtype in actual.dtypes[-2:]] == ["bigint", "int"]
    assert "200, Partial" in get_executed_plan(
        actual
    ) and "Cartesian" not in get_executed_plan(actual)
    assert_same_rows(
        actual, run_sql(sample_dir, "documents", queries_sql.SOURCE_DIVERGENCES)
    )


def test_matches_hand_computed_divergences(spark):
    rows = [(1, "a a b", "xx", "left"), (2, "A, a; b once", "xx", "left")]
    rows.append((3, "a b", "xx", "right"))
    # Smoothed shares: 5/8 and 3/8 for "left", 1/2 each for "right", 6/10 and 4/10 for the language.
    expected = [
        ("xx", "left", "pair", "right", 31_249_999 + 31_249_999, 1),
        ("xx", "right", "pair", "left", 24_999_999 + 41_666_666, 1),
        ("xx", "left", "term", "a", 1_041_666, 1),
        ("xx", "right", "term", "b", 24_999_999, 1),
    ]
    assert_same_rows(SourceDivergence().audit(documents(spark, rows)), expected)


def test_run_length_divergences_match_dense_computation():
    rng = np.random.default_rng(0)
    p, q = (np.repeat(rng.integers(1, 10**7, 60 // n), n) for n in (4, 6))
    expected = ((p - q) ** 2 // q).sum(), ((p - q) ** 2 // p).sum()
    assert RunLengthColumn.of(p).divergences(RunLengthColumn.of(q)) == expected
    assert len(RunLengthColumn.of(p).ends) == 15


def test_clustering_terms_reduces_run_count():
    rng = np.random.default_rng(1)
    counts = rng.poisson(2000 / rng.permutation(np.arange(1, 20_001)), (6, 20_000))
    counts = counts[:, counts.any(axis=0)]
    source, term = np.nonzero(counts)
    positions = cluster_term_positions(term, source, counts[source, term])
    assert sorted(positions) == list(range(counts.shape[1]))
    runs_before, runs_after = (
        sum(len(RunLengthColumn.of(column).ends) for column in matrix)
        for matrix in (counts, counts[:, np.argsort(positions)])
    )
    assert runs_after < runs_before / 3


@pytest.mark.parametrize(
    "rules",
    [
        SourceDivergence(top_terms=7),
        SourceDivergence(slice_counts=300, panel_sources=9),
    ],
)
def test_matches_brute_force_with_slices_panels_and_source_skew(spark, rules):
    rng = random.Random(2)
    sources = ["hot"] * 20 + ["é", "z", "🙂", "￿", *map(str, range(36))]
    rows = [
        (
            n,
            " ".join(generate_words(n, 40, "aBéÉ")),
            rng.choice("xy"),
            rng.choice(sources),
        )
        for n in range(300)
    ]
    assert_same_rows(
        rules.audit(documents(spark, rows)),
        brute_force_divergence(rows, rules.top_terms),
    )


def test_handles_edge_case_rows_and_empty_vocabulary(spark):
    names = [None, "", "one", "other"]
    rows = [
        (*row, names[n % 2], names[n % 4])
        for n, row in enumerate(make_edge_case_texts() * 3)
    ]
    rows += [(1, "rare", "bare", "a"), (2, None, "bare", "b"), (3, "12", "", "silent")]
    rows += [(4, "only only", "lonely", "a")] * 3
    expected = brute_force_divergence(rows)
    assert ("bare", "a", "pair", "b", 0, 1) in expected
    assert_same_rows(SourceDivergence().audit(documents(spark, rows)), expected)
    assert SourceDivergence().audit(documents(spark, [])).isEmpty()


def test_smoothed_share_is_exact_when_product_overflows_int64(spark):
    rows = [(count, 2 * 10**13, 10**9 + 7) for count in (5, 9_223_372_036, 10**12 + 1)]
    df = create_small_df(spark, rows, "n bigint, total bigint, vocabulary bigint")
    expected = [
        (1 + 10**9 * (n + 1) // (total + vocab_size),) for n, total, vocab_size in rows
    ]
    assert_same_rows(df.select(smoothed_share("n", "total")), expected)
