"""Tests for substring deduplication."""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from mailsift.llm import queries, queries_sql, remove_repeated_passages, tally
from mailsift.llm.substring_dedup import CountMin, Windows, disambiguate_duplicate_ids
from mailsift.llm.texts import WORD_PATTERN
from tests.llm.support import documents, make_edge_case_texts, generate_words, run_sql
from tests.support.compare import assert_same_rows


def brute_force_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    tokenized = [re.findall(WORD_PATTERN, text or "") for _, text in rows]
    windows = [
        [tuple(w[i : i + window_size]) for i in range(len(w) - window_size + 1)]
        for w in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), words, doc_windows in zip(rows, tokenized, windows):
        removed = {
            i + n
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for n in range(window_size)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                deduped_text,
                [(r[0], r[-1] + 1) for r in runs],
            )
        )
    return results


def results(deduped_df) -> list[tuple]:
    return [(*row[:4], list(map(tuple, row.removed))) for row in deduped_df.collect()]


def test_query_matches_sql(spark, sample_dir):
    actual = queries.repeated_passages(spark, sample_dir)
    assert actual.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert_same_rows(
        actual, run_sql(sample_dir, "documents", queries_sql.REPEATED_PASSAGES)
    )


@pytest.mark.parametrize(
    "depth, cells_per_word, fan_out", [(2, 8, tally.FAN_OUT), (3, 0.01, 5)]
)
def test_matches_brute_force_regardless_of_sketch_size(
    spark, monkeypatch, depth, cells_per_word, fan_out
):
    monkeypatch.setattr(tally, "FAN_OUT", fan_out)
    passage = generate_words(1, 35)
    short_passage = generate_words(2, 34)
    rows = [
        (n, " ".join(generate_words(n, n % 7) + passage + generate_words(-n, n % 5)))
        for n in range(10, 150)
    ]
    rows += [(n, " ".join([f"a{n}", *short_passage, f"z{n}"])) for n in range(200, 210)]
    rows += [
        (300, "\n\t ".join(passage) + "\r\n"),
        (301, " ".join(passage).upper()),
        (302, " ".join(generate_words(3, 40) + ["between"] + generate_words(3, 40))),
        (303, "echo " * 35),
        (304, "again " * 36),
        (305, " ".join(passage[:20])),
        (306, " ".join(passage[20:])),
        *make_edge_case_texts(),
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), 35, depth, cells_per_word, 20_000
    )
    assert_same_rows(results(deduped_df), brute_force_substring_dedup(rows, 35))


def test_duplicate_windows_are_detected_in_original_text_only(spark):
    rows = [(1, "a x y b"), (2, "x y"), (3, "a b")]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=2)
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(1, "a b"), (2, ""), (3, "a b")]
    )


def test_sketch_never_underestimates_and_has_low_false_positive_rate():
    texts = [" ".join(generate_words(1, 20_000)), " ".join(generate_words(1, 1000))]
    windows = Windows.of(pa.chunked_array([texts]), 35)
    sketch = CountMin(2, 8 * 21_000)
    estimates = sketch.estimates(windows, sketch.of(windows).counts)
    assert (estimates >= windows.counts).all() and (windows.counts == 2).sum() == 966
    assert 0 < np.mean(estimates[windows.counts == 1] == 2) < 0.03


def test_duplicate_rows_do_not_skew_blocks(spark):
    text = " ".join(generate_words(1, 40))
    docs = documents(spark, [(1, text), (None, text)] * 2000 + [(2, "alone")])
    blocks = tally.TextBlocks.of(
        disambiguate_duplicate_ids(docs.select("doc_id", "text")), block_bytes=30_000
    )
    sizes = [size for _, size in blocks.rows.groupBy("block").count().collect()]
    assert sum(sizes) == 4001 and max(sizes) < 200


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
