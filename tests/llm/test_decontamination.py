"""Tests for benchmark contamination detection. The items and their edited copies are synthetic."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailsift.llm import Decontamination, queries
from mailsift.llm.cgk import NO_KEY, calibrated_hasher
from mailsift.llm.edit_distance import best_alignments
from mailsift.llm.recipe import SCHEMAS, read_corpus_table
from mailsift.sources.tables import create_small_df
from tests.llm.support import (
    documents,
    apply_random_edits,
    tokenize_lowercase,
    levenshtein,
    make_edge_case_texts,
    generate_words,
)
from tests.support.compare import assert_same_rows

SYMBOLS = st.integers(1, 3)
ITEMS = {size: generate_words(size, size) for size in (8, 11, 15, 23, 37, 41, 60)}


def benchmark(spark, items=None):
    rows = (
        [(n, " ".join(words)) for n, words in ITEMS.items()] if items is None else items
    )
    return create_small_df(spark, rows, SCHEMAS["benchmark"])


def find_leaks_by_id(spark, rows, items=None, **options) -> dict:
    leaks_df = Decontamination(**options).find_leaks(
        documents(spark, rows), benchmark(spark, items)
    )
    return {row.doc_id: list(map(tuple, row.leaks)) for row in leaks_df.collect()}


@given(st.lists(SYMBOLS, min_size=1, max_size=8), st.lists(SYMBOLS, max_size=14))
@settings(deadline=None)
def test_alignment_finds_substring_with_minimum_edit_distance(pattern, text):
    padded = np.array([[*pattern, 0, 0]])
    texts = np.array([text], int)
    (distance,), (start,), (end,) = best_alignments(
        padded, np.array([len(pattern)]), texts
    )
    assert distance == levenshtein(pattern, text, anywhere=True)
    assert distance == levenshtein(pattern, text[start:end])


def test_key_collision_rate_decreases_with_edit_distance():
    hasher = calibrated_hasher(30, 6, 4, 0.95, 0)
    sequences = np.random.default_rng(1).integers(1, 2**64, (200, 90), np.uint64)
    rates, keys = [], hasher.keys(sequences[:, :30])
    for num_edits in (0, 3, 15, 250):
        edited = [
            apply_random_edits(row, num_edits, n, sequences[n - 1])[:30]
            for n, row in enumerate(sequences)
        ]
        rates.append(
            np.mean(keys == hasher.keys(np.array(edited)), where=keys != NO_KEY)
        )
    assert 1 == rates[0] > rates[1] > rates[2] > 0.01 > rates[3]


def test_recall_and_precision_against_brute_force(spark):
    detector = Decontamination()
    rows = []
    expected = {}
    for size, item in ITEMS.items():
        max_edits = int(detector.allowed_edits(np.array(size)))
        for n in range(60):
            doc_id, num_edits = (
                100 * size + n,
                [0, max_edits // 2, max_edits, max_edits, max_edits + 2][n % 5],
            )
            edited = apply_random_edits(item, num_edits, doc_id, generate_words(0, 500))
            words = (
                generate_words(doc_id, n % 4 * 9)
                + edited
                + generate_words(-doc_id - 1, n % 3 * 9)
            )
            rows.append((doc_id, " ".join(words)))
            if (distance := levenshtein(item, words, anywhere=True)) <= max_edits:
                expected[doc_id] = distance, max_edits
    actual = {
        doc_id: leaks
        for doc_id, leaks in find_leaks_by_id(spark, rows).items()
        if leaks
    }

    assert set(actual) <= set(expected) and len(expected) < len(rows) - 50
    for doc_id, [(item_id, num_edits, start, end, _)] in actual.items():
        assert (
            levenshtein(ITEMS[item_id], dict(rows)[doc_id].split()[start:end])
            == num_edits
        )
    assert all(
        actual[doc_id][0][1] == 0
        for doc_id, (num_edits, _) in expected.items()
        if num_edits == 0
    )
    detected_at_threshold = [
        n in actual
        for n, (num_edits, max_edits) in expected.items()
        if num_edits == max_edits > 0
    ]
    assert (
        len(detected_at_threshold) > 50
        and np.mean(detected_at_threshold) >= detector.recall
    )


def test_matching_ignores_case_and_formatting_but_respects_document_boundaries(spark):
    item = ITEMS[23]
    rows = [
        (1, "Q: “" + ",\n".join(item).upper() + "”"),
        (2, " ".join(item[:12])),
        (3, " ".join(item[12:])),
        (4, " ".join(generate_words(5, 50_000) + item + item + ITEMS[8])),
        (5, " ".join(reversed(item))),
    ]
    expected = {
        1: [(23, 0, 1, 24)],
        4: [(8, 0, 50_046, 50_054), (23, 0, 50_000, 50_023)],
    }
    docs = documents(spark, rows).coalesce(1)
    actual = (
        Decontamination()
        .find_leaks(docs, benchmark(spark))
        .filter("size(leaks) > 0")
        .collect()
    )
    assert {row.doc_id: [leak[:4] for leak in row.leaks] for row in actual} == expected


def test_recall_across_edit_positions_and_types(spark):
    items = {
        n: generate_words(n, size)
        for n, size in enumerate([10, 15, 20, 30, 35, 50, 60, 100] * 5)
    }
    rows = []
    patterns = list(product(range(3), ["spread", "front", "back"]))
    for (pattern_id, (edit_type, placement)), (n, item) in product(
        enumerate(patterns), items.items()
    ):
        num_edits, edited = len(item) // 5, list(item)
        start = {"front": 1, "back": len(item) - num_edits - 1}.get(placement)
        for i in reversed(
            range(start, start + num_edits) if start else range(2, len(item), 5)
        ):
            edited[i : i + 1] = ([], ["other"], ["other", edited[i]])[edit_type]
        assert levenshtein(item, edited) <= num_edits
        words = generate_words(n + 50, n % 3 * 8) + edited + ["end"] * (n % 2)
        rows.append((100 * pattern_id + n, " ".join(words)))
    actual = find_leaks_by_id(
        spark, rows, [(n, " ".join(item)) for n, item in items.items()]
    )
    full_match_pattern_ids = [
        n // 100
        for n in actual
        if [leak[::4] for leak in actual[n]] == [(n % 100, False)]
    ]
    assert min(
        np.bincount(full_match_pattern_ids, minlength=len(patterns))
    ) >= 0.95 * len(items)


def test_short_items_and_scripts_without_spaces(spark):
    question = "世界上最高的山峰是哪一座它的海拔大约是多少米请用一句话回答这个问题"
    items = [
        (1, "Who wrote the novel Pride and Prejudice?"),
        (2, question),
        (3, "ka lo"),
    ]
    rows = [
        (1, "Quiz: who wrote the novel pride and prejudice"),
        (2, "who wrote the novel sense and prejudice"),
        (3, f"问题：{question}。答案如下"),
        (4, question.replace("大约", "约")),
        (5, "lo ka lo"),
    ]
    expected = {1: [(1, 0, 1, 8, False)], 2: [], 3: [(2, 0, 2, 35, False)]}
    expected |= {4: [(2, 1, 0, 32, False)], 5: [(3, 0, 1, 3, False)]}
    assert find_leaks_by_id(spark, rows, items) == expected


def test_long_items_match_in_full_and_long_excerpts_are_partial_leaks(spark):
    item = generate_words(3, 100)
    filler = generate_words(4, 30)
    edited = ["other" if i % 7 == 3 else word for i, word in enumerate(item)]
    rows = [(start, " ".join(filler + item[start : start + 50])) for start in range(51)]
    rows += [
        (60, " ".join(filler + item)),
        (61, " ".join(edited)),
        (62, " ".join(item[40:70])),
    ]
    actual = find_leaks_by_id(spark, rows, [(3, " ".join(item))])
    assert all(actual[doc_id][0][-1] for doc_id in range(51))
    assert actual[0] == [(3, 0, 30, 80, True)] and actual[62] == []
    assert actual[60] == [(3, 0, 30, 130, False)] and actual[61] == [
        (3, 14, 0, 100, False)
    ]


def test_sharded_benchmark_finds_same_leaks_in_single_scan(spark):
    rows = [(1, " ".join(sum(ITEMS.values(), []))), (2, "nothing here")]
    rows_scanned = spark.sparkContext.accumulator(0)
    docs = documents(spark, rows).select("doc_id", "text")

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    detector = Decontamination(part_bytes=700)
    actual = detector.find_leaks(
        docs.mapInArrow(count_rows, docs.schema), benchmark(spark)
    )
    assert rows_scanned.value == len(rows)
    expected = find_leaks_by_id(spark, rows)
    assert len(expected[1]) == len(ITEMS) and dict(actual.collect()) == expected


def test_handles_edge_case_benchmark_items(spark):
    long_text = " ".join(generate_words(3, 3000))
    short_text = " ".join(ITEMS[15])
    items = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "?!"),
        (None, short_text),
        (None, short_text),
    ]
    rows = [(1, long_text), (2, "?!"), (3, short_text), (4, "")]
    expected = {1: [(3, 0, 0, 3000, False)], 2: [], 3: [(None, 0, 0, 15, False)], 4: []}
    assert find_leaks_by_id(spark, rows, items) == expected


def test_drops_all_contaminated_rows_and_retains_edge_cases(spark):
    leaked_text = " ".join(ITEMS[37])
    docs = documents(
        spark,
        [
            *make_edge_case_texts(),
            (902, leaked_text),
            (902, leaked_text),
            (None, leaked_text),
        ],
    )
    clean_docs = Decontamination().drop_contaminated(docs, benchmark(spark))
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs, documents(spark, make_edge_case_texts()))


@pytest.mark.parametrize("rows, items", [([], None), ([(1, "some text")], [])])
def test_empty_tables(spark, rows, items):
    assert find_leaks_by_id(spark, rows, items) == {doc_id: [] for doc_id, _ in rows}


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir
):
    def load_normalized_texts(table: str) -> list[tuple[int, str]]:
        rows = read_corpus_table(spark, sample_dir, table).collect()
        return [(row[0], f" {' '.join(tokenize_lowercase(row.text))} ") for row in rows]

    items = load_normalized_texts("benchmark")
    expected = [
        (n, any(item in text for _, item in items))
        for n, text in load_normalized_texts("documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    actual = queries.benchmark_leaks(spark, sample_dir)
    assert_same_rows(actual.select("doc_id", "contaminated"), expected)
