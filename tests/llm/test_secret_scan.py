"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from mailsift.llm import queries, scan_secrets
from mailsift.llm.recipe import read_corpus_table
from mailsift.llm.secret_scan import ALLOW_LIST, CHARACTER_CLASSES, PLACEHOLDERS
from tests.llm.support import documents, make_edge_case_texts, get_executed_plan

# Secret kind -> (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
# Test value only; not a real credential.
RANDOM_KEY = "q8Zr3LwX0vTb7NcK2hYd5MsG"


def find_pattern_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def find_high_entropy_spans(match: re.Match, min_entropy: float) -> list[tuple]:
    masked_value = re.sub(
        "(?i)" + "|".join(PLACEHOLDERS),
        lambda placeholder: " " * len(placeholder[0]),
        match[0],
    )
    spans = []
    for offset in range(len(masked_value) - 19):
        start, window = match.start() + offset, masked_value[offset : offset + 20]
        if " " not in window and entropy(window) >= min_entropy:
            should_merge = spans and spans[-1][1] >= start
            span_start, _, max_entropy = spans.pop() if should_merge else (start, 0, 0)
            spans.append((span_start, start + 20, max(max_entropy, entropy(window))))
    return [
        (start, end, pytest.approx(max_entropy)) for start, end, max_entropy in spans
    ]


def all_spans(text: str) -> list[tuple]:
    spans = [(*span, None) for span in find_pattern_spans(text)]
    for char_class in CHARACTER_CLASSES:
        for match in re.finditer(f"{char_class.pattern}{{20,}}", text):
            narrowest_class = next(
                c for c in CHARACTER_CLASSES if set(match[0]) <= set(c.alphabet)
            )
            is_allowed = any(re.fullmatch(pattern, match[0]) for pattern in ALLOW_LIST)
            if narrowest_class is char_class and not is_allowed:
                entropy_spans = find_high_entropy_spans(match, char_class.min_entropy)
                spans += [
                    (f"entropy_{char_class.name}", *span) for span in entropy_spans
                ]
    return sorted(spans, key=lambda span: span[1])


def collect_secrets(
    spark, texts: list[str | None], **scan_options
) -> list[list[tuple]]:
    rows = scan_secrets(documents(spark, enumerate(texts)), **scan_options).collect()
    return [list(map(tuple, row.secrets)) for row in rows]


def test_random_edge_case_combinations_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "🙂",
    ]

    def generate_fragment() -> str:
        chars = rng.choices(
            rng.choice(CHARACTER_CLASSES).alphabet, k=rng.randint(8, 44)
        )
        return rng.choice(
            [*fragments, "secret=", "AKIA", "".join(chars), "".join(chars).lower()]
        )

    texts = ["".join(generate_fragment() for _ in range(40)) for _ in range(150)]
    actual = collect_secrets(spark, texts)
    assert actual == list(map(all_spans, texts))
    assert len({span[0] for spans in actual for span in spans}) == 6


def test_spans_match_known_offsets(spark):
    texts = [
        "🙂 token = '0123456789abcdef'",
        "secret=elevenchars secret=twelve_chars",
        "token=secret= swallowedbythefirst",
        "AKIA" + "X" * 13 + " AKIA" + "X" * 14,
    ]
    assert [
        [span[:3] for span in spans] for spans in collect_secrets(spark, texts)
    ] == [
        [("assign", 2, 27), ("hex", 11, 27)],
        [("assign", 19, 38)],
        [],
        [("access", 18, 36)],
    ]


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    text = "x" * 200 + RANDOM_KEY + "x" * 200
    assert entropy(text) < 1
    assert collect_secrets(spark, [text]) == [
        [("entropy_base64", 196, 228, pytest.approx(math.log2(20)))]
    ]


def test_placeholder_suppresses_only_overlapping_windows(spark):
    [[span]] = collect_secrets(spark, [f"hooks/example/{RANDOM_KEY}"])
    assert span[:3] == (
        "entropy_base64",
        len("hooks/example"),
        len(f"hooks/example/{RANDOM_KEY}"),
    )


def test_allow_list_suppresses_only_entropy_findings(spark):
    non_secrets = [
        "thequickbrownfoxjumpsoverlazydogs",
        "QuickBrownFoxJumpsOverLazyDogs",
        "org/blog/2031/quick-brown-fox-jumps",
        "7d3f9a1c-52be-4086-9e7a-c41b0f6d28e5",
        f"{RANDOM_KEY[:12]}EXAMPLE{RANDOM_KEY[12:]}",
    ]
    assert not any(collect_secrets(spark, non_secrets))
    assert all(collect_secrets(spark, non_secrets, allow_list=(), placeholders=()))
    [spans] = collect_secrets(spark, [f"token={RANDOM_KEY}"], allow_list=[".*"])
    assert [span[0] for span in spans] == ["assign"]


def test_handles_edge_case_rows_long_candidate_and_many_secrets(spark):
    texts = [text for _, text in make_edge_case_texts()] + [
        RANDOM_KEY * 2000,
        "deadbeefdeadbeef é " * 20_000,
    ]
    assert collect_secrets(spark, texts) == [all_spans(text or "") for text in texts]
    assert collect_secrets(spark, []) == []


def test_query_matches_brute_force_without_python_udfs_or_shuffle(spark, sample_dir):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans)

    result_df = queries.document_secrets(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))
    expected = {}
    for doc in read_corpus_table(spark, sample_dir, "documents").collect():
        pattern_spans = find_pattern_spans(doc.text)
        counts = [sum(span[0] == kind for span in pattern_spans) for kind in PATTERNS]
        digest = hashlib.sha256(format_spans(pattern_spans).encode()).hexdigest()
        expected[doc.doc_id] = (*counts, digest, format_spans(all_spans(doc.text)))
    assert {row.doc_id: row[1:] for row in result_df.collect()} == expected
