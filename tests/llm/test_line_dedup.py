"""Tests for exact and near-duplicate line removal, using synthetic lines and typos."""

from __future__ import annotations

import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mailsift.llm import LineDedup, queries
from mailsift.llm.edit_distance import BandedDistance
from mailsift.llm.recipe import read_corpus_table
from mailsift.llm.segment_index import SegmentIndex
from mailsift.llm.texts import CodePointBatch
from mailsift.sources.scratch import Workspace
from mailsift.sources.tables import create_small_df
from tests.llm.support import (
    find_connected_components,
    documents,
    apply_random_edits,
    levenshtein,
    make_edge_case_texts,
    generate_words,
)
from tests.support.compare import assert_same_rows

LINE = "a line that is long enough for two edits"


def brute_force_line_dedup(
    rows: list[tuple[int, str]], rules: LineDedup
) -> list[tuple]:
    def is_similar(left: str, right: str) -> bool:
        max_distance = min(
            rules.max_edits, min(len(left), len(right)) // rules.min_segment - 1
        )
        return (
            abs(len(left) - len(right)) <= max_distance
            and levenshtein(left, right) <= max_distance
        )

    classes = find_connected_components(
        {line for _, text in rows for line in text.split("\n")}, is_similar
    )
    first_seen, results = {}, []
    for doc_id, text in sorted(rows):
        lines, removed, near_duplicates = text.split("\n"), [], []
        for line_number, line in enumerate(lines):
            if line.strip():
                if earlier_matches := classes[line] & first_seen.keys():
                    removed.append(line_number)
                    near_duplicates += [
                        (line_number, *min(map(first_seen.get, earlier_matches)))
                    ] * (line not in first_seen)
                first_seen.setdefault(line, (doc_id, line_number))
        deduplicated_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        non_blank_count = sum(bool(line.strip()) for line in lines)
        results.append(
            (
                doc_id,
                non_blank_count,
                len(removed),
                len(near_duplicates),
                removed,
                deduplicated_text,
                near_duplicates,
            )
        )
    return results


@pytest.mark.parametrize("band", [0, 1, 2, 5, 31])
def test_banded_distance_matches_capped_levenshtein(band):
    rng, strings = random.Random(band), []
    for n in range(400):
        base = rng.choices("ab🙂"[: 2 + n % 2], k=rng.choice([10, 12, 70, 140]))
        edited = apply_random_edits(base, rng.randint(0, 8), n, "abc")
        strings += [
            "".join(base),
            "".join(edited[: rng.choice([None, None, None, 0, 3])]),
        ]
    code_points = CodePointBatch.of(pa.array(strings))
    left = np.arange(0, 800, 2)
    distances = BandedDistance(code_points.codes, code_points.bounds, band).between(
        left, left + 1
    )
    assert distances.tolist() == [
        min(levenshtein(*strings[n : n + 2]), band + 1) for n in left
    ]


@pytest.mark.parametrize(
    "rules",
    [
        LineDedup(),
        LineDedup(crowd_limit=1, cell_bytes=30_000),
        LineDedup(max_edits=3, min_segment=3, block_bytes=1000, cell_bytes=30_000),
        LineDedup(max_edits=3, min_segment=3, crowd_limit=10),
    ],
)
def test_dedup_of_typo_variants_matches_brute_force(spark, rules):
    rng = random.Random(7)
    bases = [
        " ".join(generate_words(size, 20))[:size]
        for size in (6, 12, 23, 24, 25, 35, 36, 37, 48)
    ]
    bases += [bases[-1]] * 4

    def generate_line() -> str:
        edited = apply_random_edits(
            rng.choice(bases), rng.randint(0, 4), rng.random(), "xé漢"
        )
        return rng.choice(["".join(edited)] * 9 + ["", " \t"])

    rows = [
        (n, "\n".join(generate_line() for _ in range(8)))
        for n in rng.sample(range(999), 45)
    ]
    expected = brute_force_line_dedup(rows, rules)
    assert 30 < sum(row[3] for row in expected) < sum(row[1] for row in expected) - 60
    assert_same_rows(rules.apply(documents(spark, rows)), expected)


def test_templated_lines_are_deduplicated_with_few_candidate_pairs(spark):
    rng = random.Random(0)
    template = "Your order {} has been shipped and will arrive soon"
    codes = ["".join(rng.choices(string.ascii_letters, k=12)) for _ in range(3000)]
    codes += [f"#{code[1:]}#" for code in codes[:50]] + ["a" * 12]
    texts = [template.format(code) for code in codes]
    near_duplicates_df = (
        LineDedup().apply(documents(spark, enumerate(texts))).filter("n_near > 0")
    )
    expected = [(3000 + original_id, [original_id]) for original_id in range(50)]
    assert_same_rows(
        near_duplicates_df.select("doc_id", "near_copies.kept_in"), expected
    )

    lines_df = create_small_df(spark, enumerate(texts), "member bigint, text string")
    with Workspace(spark) as workspace:
        members = (
            SegmentIndex(2, 12, 2000, 1 << 20).candidates(lines_df, workspace).collect()
        )
    bucket_sizes = Counter(key >> 1 for member in members for key in member.buckets)
    pair_count = sum(
        bucket_sizes[key >> 1] - 1
        for member in members
        for key in member.buckets
        if key % 2 == 0
    )
    assert 50 <= pair_count < 5 * len(texts)


def test_transitive_near_duplicates_keep_only_first_occurrence(spark):
    four_edits = LINE.replace("line", "XXXX")
    two_edits = LINE.replace("line", "XXne")
    rows = [
        (1, f"{four_edits}\n\nshort"),
        (2, f"{LINE}\n\nshirt\nshort"),
        (3, two_edits),
    ]
    result_df = LineDedup().apply(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(result_df, [rows[0], (2, "\nshirt"), (3, "")])


def test_edits_at_both_ends_of_a_very_long_line(spark):
    line = " ".join(generate_words(1, 8000))
    rows = [(1, line), (2, f"x{line}x"), (3, f"yy{line}y")]
    result_df = LineDedup().apply(documents(spark, rows)).select("doc_id", "n_near")
    assert_same_rows(result_df, [(1, 0), (2, 1), (3, 0)])


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*make_edge_case_texts(), (None, LINE), (5, LINE + "!")]
    expected = [(doc_id, "" if text in (None, LINE) else text) for doc_id, text in rows]
    assert_same_rows(
        LineDedup().apply(documents(spark, rows)).select("doc_id", "text"), expected
    )
    assert LineDedup().apply(documents(spark, [])).count() == 0


def test_query_accounts_for_every_distinct_line(spark, sample_dir):
    def get_non_blank_lines(rows) -> list[str]:
        return [line for row in rows for line in row.text.split("\n") if line.strip()]

    before = get_non_blank_lines(
        read_corpus_table(spark, sample_dir, "documents").collect()
    )
    result_rows = queries.deduplicated_lines(spark, sample_dir).collect()
    after = get_non_blank_lines(result_rows)
    assert (
        len(after)
        == len(set(after))
        == len(set(before)) - sum(row.n_near for row in result_rows)
    )
    assert len(after) == len(before) - sum(row.n_removed for row in result_rows)
