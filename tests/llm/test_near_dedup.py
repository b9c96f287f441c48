"""Tests for near-duplicate clustering, using synthetic documents and edited copies."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.llm import NearDuplicates, near_dedup, queries, scouting
from mailsift.llm.linking import similarity_classes
from mailsift.llm.near_dedup import IDF_UNITS, weighted_samples
from mailsift.llm.recipe import read_corpus_table
from mailsift.operators.lookup import BUDGET_SETTING
from mailsift.session import changed_settings
from mailsift.sources.scratch import Workspace
from tests.llm.support import (
    find_connected_components,
    documents,
    apply_random_edits,
    tokenize_lowercase,
    make_edge_case_texts,
    generate_words,
)
from tests.support.compare import assert_same_rows


def brute_force_near_dedup(rows: list[tuple[int, str]]) -> list[tuple]:
    def count_shingles(words: list[str]) -> Counter:
        return Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    shingles_by_text = {
        text: count_shingles(tokenize_lowercase(text)) for _, text in rows
    }
    doc_frequency = Counter(
        shingle for shingles in shingles_by_text.values() for shingle in shingles
    )
    idf = {
        s: 1 + math.log((1 + len(shingles_by_text)) / (1 + count))
        for s, count in doc_frequency.items()
    }
    tiered_weights = {
        s: 1 if 4 * count > len(shingles_by_text) else 2
        for s, count in doc_frequency.items()
    }

    def qualifies_for_tiered_weights(shingles: Counter) -> bool:
        shared_count = sum(
            count for s, count in shingles.items() if doc_frequency[s] >= 3
        )
        boilerplate_count = sum(
            count for s, count in shingles.items() if tiered_weights[s] == 1
        )
        return (
            2 * shared_count > shingles.total()
            and not 0.5 < boilerplate_count / shingles.total() < 0.8
        )

    def build_weighted_vector(shingles: Counter, weights: dict) -> tuple[dict, int]:
        vector = {
            hash(s): count * round(IDF_UNITS * weights[s])
            for s, count in shingles.items()
        }
        return vector, sum(vector.values())

    tfidf_vectors = {
        text: build_weighted_vector(shingles, idf)
        for text, shingles in shingles_by_text.items()
    }
    tiered_vectors = {
        text: build_weighted_vector(shingles, tiered_weights)
        for text, shingles in shingles_by_text.items()
        if qualifies_for_tiered_weights(shingles)
    }

    def meets_jaccard_threshold(vectors: dict, *texts: str) -> bool:
        (left, left_total), (right, right_total) = (
            vectors.get(text, ({}, 0)) for text in texts
        )
        overlap = sum(min(left[s], right[s]) for s in left.keys() & right.keys())
        return overlap > 0 and overlap / (left_total + right_total - overlap) >= 0.8

    def is_similar(left: str, right: str) -> bool:
        return meets_jaccard_threshold(
            tfidf_vectors, left, right
        ) or meets_jaccard_threshold(tiered_vectors, left, right)

    classes = find_connected_components(shingles_by_text, is_similar)
    results = []
    for doc_id, text in rows:
        member_ids = [
            other_id for other_id, other_text in rows if other_text in classes[text]
        ]
        results.append(
            (doc_id, min(member_ids), len(member_ids), doc_id != min(member_ids))
        )
    return results


def test_sample_match_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**62, size=1500).astype(np.uint64)
    left = rng.integers(1, 100, 1500)
    for right in (
        left,
        2 * left,
        rng.permutation(left),
        left * (np.arange(1500) < 1200),
    ):
        nonzero = right > 0
        left_samples = weighted_samples(keys, left, 2000, seed=0)
        right_samples = weighted_samples(
            keys[nonzero][::-1], right[nonzero][::-1], 2000, seed=0
        )
        similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
        assert np.mean(left_samples == right_samples) == pytest.approx(
            similarity, abs=0.035
        )


def test_query_matches_brute_force(spark, sample_dir):
    docs = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.near_duplicate_classes(spark, sample_dir), brute_force_near_dedup(docs)
    )


def test_large_cluster_near_threshold_stays_connected_across_cells(spark, monkeypatch):
    monkeypatch.setattr(scouting, "TILE_MEMBERS", 20)
    base = generate_words(0, 400)
    noise_words = generate_words(1, 900)
    rows = [
        (n, " ".join(apply_random_edits(base, n % 8, n, noise_words)))
        for n in range(150)
    ]
    rows += [(n, " ".join(generate_words(n, 30))) for n in range(200, 500)]
    chain = generate_words(2, 200)
    for n in range(600, 630):
        chain = apply_random_edits(chain, 1, n, noise_words)
        rows.append((n, " ".join(chain)))
    expected = brute_force_near_dedup(rows)
    assert 60 < expected[0][2] < 140 and expected[-1][2] == 30
    deduplicator = NearDuplicates(block_bytes=30_000, cell_bytes=100_000)
    with changed_settings(spark, {BUDGET_SETTING: "1000"}):
        assert_same_rows(deduplicator.classes(documents(spark, rows)), expected)


@pytest.mark.parametrize(
    "copies, others, edits", [(5, 900, 4), (200, 900, 4), (400, 0, 2)]
)
def test_near_duplicates_match_original_regardless_of_cluster_size(
    spark, copies, others, edits
):
    original = generate_words(0, 200)

    def make_near_duplicate(doc_id: int) -> str:
        edit_positions = random.Random(doc_id).sample(
            range(200), edits if doc_id else 0
        )
        return " ".join(
            f"typo{doc_id}" if i in edit_positions else word
            for i, word in enumerate(original)
        )

    rows = [(n, make_near_duplicate(n)) for n in range(copies)]
    rows += [
        (n, " ".join(generate_words(n, 30))) for n in range(copies, copies + others)
    ]
    result_df = (
        NearDuplicates().classes(documents(spark, rows)).filter("class_size > 1")
    )
    assert_same_rows(result_df, [(n, 0, copies, n > 0) for n in range(copies)])


def test_duplicate_cluster_spanning_many_cells_needs_few_comparisons(spark):
    comparisons = spark.sparkContext.accumulator(0)

    class AlwaysSimilarComparator:
        def __init__(self, members):
            assert members.num_rows < 600

        def slack(self, left, right):
            return np.zeros(len(left))

        def similar(self, left, right):
            comparisons.add(len(left))
            return np.ones(len(left), bool)

    members_df = spark.range(3000).selectExpr(
        "id AS member",
        "array(2L, 4L) AS buckets",
        "0L AS home",
        "3000L AS crowd",
        "0L AS bytes",
    )
    with Workspace(spark) as workspace:
        classes_df = similarity_classes(
            members_df, AlwaysSimilarComparator, workspace, cell_bytes=400_000
        )
        assert tuple(
            classes_df.agg(F.count("*"), F.count_distinct("component")).first()
        ) == (3000, 1)
    assert comparisons.value < 2 * 3000


def test_templated_pages_need_few_comparisons_and_little_replication(
    spark, monkeypatch
):
    comparisons, rows_loaded = (spark.sparkContext.accumulator(0) for _ in range(2))
    rng = random.Random(0)
    template = generate_words(0, 400)

    def spy_similarity_classes(members_df, make_comparator, *args):
        class CountingComparator:
            def __init__(self, rows):
                rows_loaded.add(rows.num_rows)
                self.inner = make_comparator(rows)
                self.slack = self.inner.slack

            def similar(self, left, right):
                comparisons.add(len(left))
                return self.inner.similar(left, right)

        return similarity_classes(members_df, CountingComparator, *args)

    def generate_page() -> str:
        slots = {i: f"slot{i}x{rng.randrange(8)}" for i in range(10, 400, 20)}
        return " ".join(slots.get(i, word) for i, word in enumerate(template))

    pages = [generate_page() for _ in range(4000)]
    docs_df = documents(
        spark, enumerate([*pages, *(f"{text} again" for text in pages[:20])])
    )
    monkeypatch.setattr(near_dedup, "similarity_classes", spy_similarity_classes)
    duplicates_df = (
        NearDuplicates(cell_bytes=1 << 20).classes(docs_df).filter("is_duplicate")
    )
    assert_same_rows(
        duplicates_df.select("doc_id", "class_id"), [(4000 + n, n) for n in range(20)]
    )
    assert comparisons.value < 50
    # A page is loaded up to 3 times in its own cell. Replicating it to every cell would make that 40.
    assert rows_loaded.value < 4 * len(pages)


def test_detects_near_duplicates_in_text_without_spaces(spark):
    text, unrelated_text = (
        "".join(generate_words(seed, 150, "山川田中本日月火水木")) for seed in (1, 2)
    )
    rows = [(1, text), (2, f"{text[:200]}金{text[201:]}"), (3, unrelated_text)]
    expected = [(1, 1, 2, False), (2, 1, 2, True), (3, 3, 1, False)]
    assert brute_force_near_dedup(rows) == expected
    assert_same_rows(NearDuplicates().classes(documents(spark, rows)), expected)


def test_shared_boilerplate_does_not_cause_false_positives(spark):
    footer = generate_words(0, 200)
    rows = [(n, " ".join(generate_words(n, 15) + footer)) for n in range(1, 80)]
    assert (
        NearDuplicates().classes(documents(spark, rows)).filter("is_duplicate").count()
        == 0
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_texts(),
        (909, dict(make_edge_case_texts())[908] + " more"),
        (None, "One!"),
        (910, "?!"),
    ]
    docs_df = documents(spark, rows)
    classes_df = NearDuplicates().classes(docs_df).filter("class_size > 1")
    expected = [(900, 900, 3, False), (901, 900, 3, True), (None, 900, 3, True)]
    expected += [(902, 902, 2, False)] * 2 + [(908, 908, 2, False), (909, 908, 2, True)]
    expected += [(2**63 - 1, 2**63 - 1, 2, False), (None, 2**63 - 1, 2, True)]
    assert_same_rows(classes_df, expected)

    deduplicated_df = NearDuplicates().drop_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    dropped_rows = {(901, ""), (None, None), *rows[-3:-1]}
    assert_same_rows(deduplicated_df, documents(spark, set(rows) - dropped_rows))


def test_handles_empty_input(spark):
    assert NearDuplicates().classes(documents(spark, [])).count() == 0
