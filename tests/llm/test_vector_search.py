"""Tests for exact top-k search with cover trees."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.llm import (
    quantized,
    queries,
    queries_sql,
    top_inner_products,
    vector_search,
)
from mailsift.llm.cover_tree import CoverTree, DualTreeSearch
from mailsift.sources.tables import create_small_df
from tests.llm.support import run_sql
from tests.support.compare import assert_same_rows


def clustered(count: int, dim: int, spread: int, seed: int) -> np.ndarray:
    centres = np.random.default_rng(0).integers(-200, 200, (25, dim))
    rng = np.random.default_rng(seed)
    return rng.choice(centres, count) + rng.integers(-spread, spread + 1, (count, dim))


def brute_force_knn(
    query_vectors: dict, data_vectors: dict, k: int, skip_own_id: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        scores = {
            n: sum(a * b for a, b in zip(query, vector))
            for n, vector in data_vectors.items()
        }
        candidate_ids = [n for n in scores if not (skip_own_id and n == query_id)]
        top_ids = sorted(candidate_ids, key=lambda n: (-scores[n], n))[:k]
        results += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    return results


def vectors(spark, rows):
    df = create_small_df(spark, rows, "vec_id bigint, vector array<bigint>")
    return df.withColumns(
        {name: F.lit("extra") for name in ("score", "rank", "data_block")}
    )


def test_query_matches_sql(spark, sample_dir):
    actual = queries.nearest_embeddings(spark, sample_dir)
    assert actual.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(
        actual, run_sql(sample_dir, "embeddings", queries_sql.NEAREST_EMBEDDINGS)
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.of(clustered(1500, 5, 30, seed=1), leaf_size=4)
    assert sorted(tree.rows) == list(range(1500))
    for node in np.arange(len(tree.radii))[:, None]:
        offsets = tree.points[tree.members(node)] - tree.centres(node)
        assert np.linalg.norm(offsets, axis=1).max() == pytest.approx(
            tree.radii[node][0]
        )
        if len(children := tree.children(node)):
            assert tree.members(children).tolist() == tree.members(node).tolist()
            centres = tree.centres(children)
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert (
                distances[np.triu_indices(len(children), 1)].min()
                > tree.radii[children].max()
            )


@pytest.mark.parametrize(
    "width, spread, leaf", [(2, 2, 1), (3, 0, 8), (8, 9, 8), (64, 300, 32)]
)
def test_search_is_exact_with_ties_across_dimensions(width, spread, leaf):
    query_vectors = clustered(120, width, spread, 2)
    data_vectors = clustered(2500, width, spread, 3)
    trees = CoverTree.of(query_vectors, leaf), CoverTree.of(data_vectors, leaf)
    query_idx, data_idx, _ = DualTreeSearch(*trees, 5, np.full(120, -1)).run()
    expected = np.argsort(-(query_vectors @ data_vectors.T), axis=1, kind="stable")[
        :, :5
    ]
    assert (
        data_idx[np.argsort(query_idx, kind="stable")].tolist()
        == expected.ravel().tolist()
    )


def test_most_pairs_of_clustered_vectors_are_pruned():
    query_vectors = clustered(400, 16, 5, seed=2)
    data_vectors = clustered(5000, 16, 5, seed=3)
    trees = CoverTree.of(query_vectors, 8), CoverTree.of(data_vectors, 8)
    search = DualTreeSearch(*trees, 5, np.full(400, -1))
    search.run()
    assert search.pairs_scored < 0.3 * 400 * 5000


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_matches_brute_force_with_small_blocks_and_duplicate_vectors(
    spark, skip_own_id
):
    points = clustered(600, 4, 20, seed=4)
    points[::3] = points[0]
    data_vectors = dict(enumerate(points.tolist(), start=-300))
    query_vectors = {n: vector for n, vector in data_vectors.items() if n % 20 == 0}
    dfs = vectors(spark, query_vectors.items()), vectors(spark, data_vectors.items())
    actual = top_inner_products(
        *dfs, 5, skip_own_id, query_block_rows=10, data_block_rows=150
    )
    assert_same_rows(
        actual, brute_force_knn(query_vectors, data_vectors, 5, skip_own_id)
    )


def test_most_tiles_of_clustered_vectors_are_never_shuffled(spark, monkeypatch):
    data_vectors = dict(enumerate(clustered(1600, 16, 3, seed=5).tolist()))
    query_vectors = {n: data_vectors[n] for n in range(0, 1600, 25)}
    original_tiles = vector_search._tiles
    pair_counts = []

    def spy_on_tiles(visits, cells, *sizes):
        pair_counts.extend(cells.sizes[row.cell] for row in visits.collect())
        return original_tiles(visits, cells, *sizes)

    monkeypatch.setattr(vector_search, "_tiles", spy_on_tiles)
    dfs = vectors(spark, query_vectors.items()), vectors(spark, data_vectors.items())
    actual = top_inner_products(*dfs, 5, data_block_rows=100)
    assert_same_rows(actual, brute_force_knn(query_vectors, data_vectors, 5))
    assert sum(pair_counts) < 0.15 * len(query_vectors) * len(data_vectors)


def test_large_magnitude_vectors_fail_only_if_returned_score_overflows(spark):
    def search(*extra_vectors: list[float], k: int):
        rows = enumerate([[1.0, 0.0], [2e7, 0.0], [0.5, 0.5], *extra_vectors])
        df = create_small_df(spark, rows, "vec_id bigint, e array<float>")
        df = df.select("vec_id", quantized("e").alias("vector"))
        return top_inner_products(df.filter("vec_id = 0"), df, k)

    expected = [(0, 1, 1, 1_310_720_000_000), (0, 2, 3, 49_152), (0, 3, 2, 32_768)]
    assert_same_rows(search([0.75, 3e38], [-3e38, 0.0], k=3), expected)
    with pytest.raises(Exception, match="score of 0 with 3 does not fit"):
        search([-3e38, 0.0], k=3).collect()


def test_handles_edge_case_rows(spark):
    int32_max = 2**31 - 1
    valid_vectors = {
        1: [int32_max, 1],
        2: [int32_max, 2],
        3: [int32_max, 3],
        4: [],
        5: [0, 0, 7],
        6: [-1],
    }
    dropped_rows = [(None, [1]), (7, None), (8, [1, None]), (6, [-1]), (6, [-2])]
    df = vectors(spark, [*valid_vectors.items(), *dropped_rows])
    assert_same_rows(
        top_inner_products(df, df, 9), brute_force_knn(valid_vectors, valid_vectors, 9)
    )


def test_quantization_rounds_down_and_maps_non_finite_values_to_null(spark):
    rows = [
        ([0.999, -0.001, 0.0],),
        ([math.nan, math.inf, -math.inf, None, 2.0**100],),
        (None,),
    ]
    actual = (
        create_small_df(spark, rows, "e array<float>").select(quantized("e")).collect()
    )
    assert [row[0] for row in actual] == [[255, -1, 0], [*[None] * 4, 2**108], None]


def test_empty_input_or_single_vector_returns_no_rows(spark):
    single_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    for query_df, data_df in [
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ]:
        assert top_inner_products(query_df, data_df, 5).count() == 0
