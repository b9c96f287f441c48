"""Tests for SimHash fingerprints and their connected components. Edited copies are synthetic."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from mailsift.llm import SimHash, queries
from mailsift.llm.bk_trees import BKForest
from mailsift.llm.recipe import read_corpus_table
from mailsift.operators.lookup import BUDGET_SETTING
from mailsift.session import changed_settings
from tests.llm.support import (
    find_connected_components,
    documents,
    apply_random_edits,
    make_edge_case_texts,
    generate_words,
)
from tests.support.compare import assert_same_rows


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_simhash(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    classes = find_connected_components(
        {bits for _, bits in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 3
    )
    results = []
    for doc_id, bits in fingerprints:
        member_ids = [
            other_id
            for other_id, other_bits in fingerprints
            if other_bits in classes[bits]
        ]
        component_id = min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        results.append((doc_id, bits, component_id, len(member_ids)))
    return results


def components(spark, rows: list[tuple], simhash: SimHash = SimHash()) -> list[tuple]:
    result_rows = simhash.components(documents(spark, rows)).collect()
    return [(doc_id, bits % 2**64, *rest) for doc_id, bits, *rest in result_rows]


def test_query_matches_brute_force(spark, sample_dir):
    docs = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id, _ in brute_force_simhash(docs)
    ]
    result_df = queries.fingerprint_components(spark, sample_dir)
    assert result_df.columns == ["doc_id", "fingerprint", "component_id"]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("mask", [0, 0b11])
def test_radius_search_finds_all_matches_and_prunes_most_nodes(mask):
    rng = np.random.default_rng(0)
    centers = rng.choice(rng.integers(2**64, size=400, dtype=np.uint64), 3000)
    bit_flips = np.uint64(1) << rng.integers(12, size=(2, 3000), dtype=np.uint64)
    points = np.unique(
        np.append(centers ^ bit_flips[0] ^ bit_flips[1], np.uint64([0, 2**64 - 1]))
    )
    forest = BKForest.of(points, np.uint64(mask))
    query_points = points[::7] ^ np.uint64(1 << 40)
    query_idx, node_idx, distances = map(
        np.concatenate, zip(*forest.visits(query_points, 3))
    )

    differences = query_points[:, None] ^ forest.nodes
    expected = np.nonzero(
        (np.bitwise_count(differences) <= 3) & (differences & mask == 0)
    )
    assert sorted(zip(query_idx[distances <= 3], node_idx[distances <= 3])) == sorted(
        zip(*expected)
    )
    assert (
        sorted(forest.nodes) == list(points) and len(query_idx) < differences.size / 5
    )


@pytest.mark.parametrize(
    "count, choices", [(0, 4), (10**7, 4), (10**9, 10), (10**11, 20)]
)
def test_any_three_bits_are_disjoint_from_at_least_one_mask(count, choices):
    masks = SimHash().masks(count)
    assert len(masks) == choices
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_partitioned_cluster_and_long_chain_match_brute_force(spark, broadcast_bytes):
    base, chain, noise_words = (
        generate_words(0, 400),
        generate_words(1, 1500),
        generate_words(2, 900),
    )
    texts = [apply_random_edits(base, n % 9, n, noise_words) for n in range(250)]
    texts += [chain := apply_random_edits(chain, 1, n, noise_words) for n in range(40)]
    rows = list(zip(random.Random(0).sample(range(999), 290), map(" ".join, texts)))
    expected = brute_force_simhash(rows)
    assert (
        10 < len({row[2] for row in expected}) < len({row[1] for row in expected}) / 2
    )
    simhash = SimHash(part_size=8, broadcast_bytes=broadcast_bytes)
    assert_same_rows(components(spark, rows, simhash), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *make_edge_case_texts(),
        (1, "ONE"),
        (2, "two\twords"),
        (3, "É"),
        (4, "é"),
        (5, "a tie of bits"),
    ]
    expected = brute_force_simhash(rows)
    assert (None, 0, 900, 4) in expected
    assert_same_rows(components(spark, rows), expected)
    assert components(spark, []) == []


@pytest.mark.parametrize("settings", [{}, {BUDGET_SETTING: "1500"}])
def test_drop_duplicates_keeps_one_full_row_per_component(spark, settings):
    base = generate_words(3, 400)
    noise_words = generate_words(4, 900)
    rows = [
        (n // 2, " ".join(apply_random_edits(base, n % 7, n, noise_words)))
        for n in range(60)
    ] + make_edge_case_texts()
    docs_df = documents(spark, rows)
    with changed_settings(spark, settings):
        deduplicated_df = SimHash().drop_duplicates(docs_df)
        result_rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and set(result_rows) <= set(
        docs_df.collect()
    )

    component_ids = {
        bits: component_id for _, bits, component_id, _ in brute_force_simhash(rows)
    }
    classes = find_connected_components(
        component_ids, lambda a, b: (a ^ b).bit_count() <= 3
    )
    expected = {(min(classes[bits]), doc_id) for bits, doc_id in component_ids.items()}
    assert len(expected) < len(component_ids)
    assert_same_rows(
        [(min(classes[fingerprint(row.text)]), row.doc_id) for row in result_rows],
        expected,
    )


def test_drop_duplicates_handles_empty_input(spark):
    assert SimHash().drop_duplicates(documents(spark, [])).isEmpty()
