"""Tests for mixing sources using hierarchical token budgets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.llm import Level, Mixture, queries, recipe
from mailsift.llm.mixing import allocate_leaf_budgets
from mailsift.sources.tables import create_small_df
from tests.llm.support import documents, make_edge_case_texts
from tests.support.compare import assert_same_rows


def collect_budgets(
    spark,
    token_counts: dict[tuple, int],
    weights: list[dict],
    budget: int,
    epochs: float = 1,
):
    token_counts_df = create_small_df(
        spark, token_counts.items(), "path array<string>, tokens bigint"
    )
    levels = [
        Level(f"level{depth}", F.lit(""), level_weights)
        for depth, level_weights in enumerate(weights)
    ]
    rows = allocate_leaf_budgets(token_counts_df, levels, budget, epochs).collect()
    return {tuple(row.path): row.budget for row in rows}


def reference_budgets(
    token_counts: dict[tuple, int],
    weights: list[dict],
    budget: Fraction,
    depth: int = 0,
) -> dict:
    """Compute exact budgets by repeatedly capping children at their token counts and reallocating."""
    if depth == len(weights):
        return dict.fromkeys(token_counts, budget)
    subtrees = defaultdict(dict)
    for path, tokens in token_counts.items():
        subtrees[path[depth]][path] = tokens
    shares, pending = {}, set(subtrees)
    while pending:
        rate = Fraction(
            budget - sum(shares.values()), sum(weights[depth][n] for n in pending)
        )
        capped = {
            n for n in pending if sum(subtrees[n].values()) <= rate * weights[depth][n]
        }
        shares |= {n: sum(subtrees[n].values()) for n in capped}
        shares |= {n: rate * weights[depth][n] for n in pending if not capped}
        pending -= set(shares)
    child_budgets = (
        reference_budgets(subtrees[name], weights, share, depth + 1)
        for name, share in shares.items()
    )
    return {
        path: share
        for leaf_budgets in child_budgets
        for path, share in leaf_budgets.items()
    }


def test_shortfall_is_reallocated_to_siblings_before_other_subtrees(spark):
    token_counts = {
        ("a", "x"): 100,
        ("a", "y"): 9000,
        ("b", "x"): 9000,
        ("b", "y"): 9000,
    }
    assert list(
        map(collect_budgets(spark, token_counts, [{}, {}], 1000).get, token_counts)
    ) == [100, 400, 250, 250]
    token_counts["a", "y"] = 200
    assert list(
        map(collect_budgets(spark, token_counts, [{}, {}], 1000).get, token_counts)
    ) == [100, 200, 350, 350]


def test_shortfall_is_never_reallocated_to_zero_weight_nodes(spark):
    token_counts = {
        ("a", "x"): 100,
        ("a", "no"): 9000,
        ("b", "no"): 9000,
        ("no", "x"): 9000,
    }
    budgets = collect_budgets(
        spark, token_counts, [{"no": 0}, {"no": 0}], 1000, epochs=2.5
    )
    assert list(map(budgets.get, token_counts)) == [250, 0, 0, 0]


@pytest.mark.parametrize("scale", [1, 10**11])
def test_budgets_match_reference_within_rounding_and_sum_to_total(spark, scale):
    rng = random.Random(scale)
    paths = {tuple(rng.choices("abcd", k=3)) for _ in range(50)}
    token_counts = {
        path: int(rng.paretovariate(1) * 100) * scale for path in sorted(paths)
    }
    weights = [{name: rng.randint(1, 9) for name in "abcd"} for _ in range(3)]
    budget = sum(token_counts.values()) // 3
    actual = collect_budgets(spark, token_counts, weights, budget)
    expected = reference_budgets(token_counts, weights, budget)
    assert sum(actual.values()) == budget
    assert all(
        abs(actual[p] - expected[p]) < 3 and 0 <= actual[p] <= token_counts[p]
        for p in token_counts
    )


def test_each_leaf_fills_its_token_budget_in_seeded_epoch_order(spark):
    sources = ["hot"] * 3000 + ["mid"] * 700 + ["tiny"] * 20
    rows = [(n, "w " * (n % 13), "en", source) for n, source in enumerate(sources)]
    docs_df = documents(spark, rows)
    mixture = Mixture.plan(
        docs_df, [Level("source", F.col("source"))], max_epochs=3, seed=5
    )
    selection = mixture.selection().collect()

    hash_cols = [
        F.xxhash64(F.expr("5L"), F.expr(f"{epoch}L"), "doc_id") for epoch in range(3)
    ]
    sort_keys = dict(docs_df.select("doc_id", F.array(*hash_cols)).collect())
    expected = []
    for source, budget in {(row.source, row.leaf_budget) for row in selection}:
        doc_ids = [n for n, _, _, name in rows if name == source]
        for epoch, _, n in sorted(
            (epoch, sort_keys[n][epoch], n) for n in doc_ids for epoch in range(3)
        ):
            if budget > 0:
                expected.append((n, epoch))
            budget -= n % 13 + 1
    assert_same_rows([(row.doc_id, row.epoch) for row in selection], expected)
    last_epochs = {
        row.source: row.epoch for row in sorted(selection, key=lambda row: row.epoch)
    }
    assert last_epochs == {"hot": 0, "mid": 2, "tiny": 2}

    mixed_df = mixture.apply(docs_df.repartition(3))
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        n for n, _ in expected
    )


def test_query_matches_target_weights(spark, sample_dir):
    rows = queries.source_mixture(spark, sample_dir).collect()
    leaf_budgets = {(row.domain, row.lang, row.source): row.leaf_budget for row in rows}
    for domain, weight in recipe.DOMAIN_WEIGHTS.items():
        domain_budget = sum(
            budget for leaf, budget in leaf_budgets.items() if leaf[0] == domain
        )
        assert domain_budget / sum(leaf_budgets.values()) == pytest.approx(
            weight, abs=1e-4
        )
    for leaf, budget in leaf_budgets.items():
        token_counts = [
            row.n_tokens for row in rows if (row.domain, row.lang, row.source) == leaf
        ]
        assert budget <= sum(token_counts) < budget + max(token_counts)


def test_keeps_edge_case_rows_and_maps_null_categories_to_unknown(spark):
    docs_df = documents(spark, make_edge_case_texts())
    mixture = recipe.plan_mixture(docs_df)
    assert_same_rows(mixture.apply(docs_df), docs_df)
    categories_df = mixture.selection().select("domain", "lang", "source").distinct()
    assert_same_rows(categories_df, [("web", "unknown", "unknown")])


def test_rows_with_duplicate_ids_are_selected_together(spark):
    docs_df = documents(spark, [(7, "a b")] * 4)
    assert (
        Mixture.plan(docs_df, [Level("lang", F.col("lang"))], budget=1)
        .apply(docs_df)
        .count()
        == 4
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    empty_df = documents(spark, [])
    assert recipe.plan_mixture(empty_df).selection().count() == 0
    with pytest.raises(InputError):
        Level("lang", F.col("lang"), {"en": -1})
    with pytest.raises(InputError):
        Mixture.plan(empty_df, [])
