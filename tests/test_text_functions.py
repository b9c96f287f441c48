"""Tests for line splitting, subject extraction, tokenization and hashing."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions import hashed_subjects, text, word_subjects
from mailsift.functions.hashing import hash_bucket
from mailsift.functions.times import slot_start, week_start
from mailsift.functions.verdicts import verdict_from_margin
from mailsift.operators.records import strip_bodies
from mailsift.sources.tables import create_small_df
from tests.support import plain
from tests.support.mail import BASE_TIME, timestamp_at

# (line, compat training tokens, compat inference tokens, hashed-model subject). None means no match.
COMPAT_CASES = [
    ("Subject: Hello, World!", ["hello", "world"], ["hello", "world"], "Hello World"),
    ("subject: lower case", None, None, "subject lower case"),
    ("SUBJECT: Upper", None, None, "SUBJECT Upper"),
    ("Subject:tight", ["tight"], ["tight"], "Subjecttight"),
    ("X-Subject: odd one", ["t", "odd", "one"], ["t", "odd", "one"], "Xodd one"),
    ("> Subject: quoted", ["t", "quoted"], ["t", "quoted"], None),
    (" Subject: indented", ["", "indented"], ["indented"], None),
    ("Subjective view", None, None, "Subjective view"),
    ("Subject: Fw: Subject: 2", ["fw", "subject", "2"], ["fw", "subject", "2"], "Fw 2"),
    ("Subject: left | right", ["left"], ["left", "|", "right"], "left  right"),
    ("Subject: |lead", ["lead"], ["|lead"], "lead"),
    ("Subject: ||", [], ["||"], ""),
    ("Subject: a - b", ["a", "", "b"], ["a", "b"], "a  b"),
    ("Subject: a\tb", ["a\tb"], ["a\tb"], "ab"),
    ("Subject: a\\s+b", ["a", "b"], ["a", "b"], "asb"),
    (
        "Subject: $5 x_50% e-mail",
        ["$5", "x_50%", "email"],
        ["$5", "x_50%", "email"],
        "5 x50 email",
    ),
    ("Subject: Café", ["café"], ["café"], "Caf"),
    ("Subject: !!!", [""], [], ""),
    ("Subject: ! !", [], [], " "),
    ("Subject:", [], [], "Subject"),
    ("Subject: ", [], [], ""),
]

FRAGMENTS = [
    "Subject:",
    "Subject: ",
    "sUBJect",
    *"aB9é \t\r\n\x00\x0b\x1f|-!.$\x85",
    "\r\n",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def evaluate(
    spark, expression: Column, values: Sequence, data_type: str = "string"
) -> list:
    df = create_small_df(spark, ([value] for value in values), f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(("line", "training", "classifying", "hashed"), COMPAT_CASES)
def test_compat_rules(spark, line, training, classifying, hashed):
    lines = word_subjects.marked_lines("value")
    expression = F.struct(
        F.get(F.transform(lines, word_subjects.compat_training_tokens), 0),
        text.split_at_spaces(word_subjects.compat_first_subject("value")),
        hashed_subjects.extract_first_subject("value", compat=True),
    )
    assert tuple(evaluate(spark, expression, [line])[0]) == (
        training,
        classifying,
        hashed,
    )


@pytest.mark.parametrize(
    ("raw", "tokens"),
    [
        ("X-Subject: odd one", ["odd", "one"]),
        ("Subject: a\tb", ["a", "b"]),
        ("Subject: a\\s+b", ["a\\sb"]),
        ("Subject: left | right", ["left", "|", "right"]),
        ("Subject: folded\n over", ["folded"]),
        ("Subject: \nnext line", []),
        ("To: me\rSubject: one\r\nSubject: two", ["one"]),
        ("no header", None),
        (None, None),
    ],
)
def test_default_subject_tokenization(spark, raw, tokens):
    assert evaluate(
        spark, text.tokenize(word_subjects.first_subject("value")), [raw]
    ) == [tokens]


def test_space_only_line_stops_hashed_subject_parsing_only_in_compat_mode(spark):
    raw_messages = [
        "To: me\n  \nSubject: late",
        " \rSubject: late",
        "To: me\n\n\t\nSubject: late",
    ]
    assert (
        evaluate(spark, hashed_subjects.extract_first_subject("value"), raw_messages)
        == ["late"] * 3
    )
    compat_subject = hashed_subjects.extract_first_subject("value", compat=True)
    assert evaluate(spark, compat_subject, raw_messages) == [None, None, "late"]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(raws=st.lists(TEXTS, min_size=40, max_size=40))
def test_text_functions_match_python_reference_on_random_input(spark, raws):
    subjects = word_subjects.all_subjects("value")
    expression = F.struct(
        text.split_lines("value"),
        subjects,
        word_subjects.first_subject("value"),
        F.transform(subjects, text.tokenize),
        hashed_subjects.extract_subjects("value"),
        hashed_subjects.extract_first_subject("value"),
        hashed_subjects.extract_subjects("value", compat=True),
        hashed_subjects.extract_first_subject("value", compat=True),
    )
    for raw, row in zip(raws, evaluate(spark, expression, raws)):
        compat_lines = takewhile(lambda line: set(line) != {" "}, plain.lines(raw))
        compat_subjects = plain.extract_cleaned_subjects("\n".join(compat_lines))
        assert tuple(row) == (
            plain.lines(raw),
            plain.subjects(raw),
            plain.first(plain.subjects(raw)),
            [plain.tokens(subject) for subject in plain.subjects(raw)],
            list(dict.fromkeys(plain.extract_cleaned_subjects(raw))),
            plain.first(plain.extract_cleaned_subjects(raw)),
            list(dict.fromkeys(compat_subjects)),
            plain.first(compat_subjects),
        )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(raws=st.lists(TEXTS, min_size=40, max_size=40))
def test_strip_bodies_preserves_subjects_for_all_classifiers(spark, raws):
    mail_df = create_small_df(spark, ([raw] for raw in raws), "raw string")
    subject_cols = (
        word_subjects.marked_lines("raw"),
        hashed_subjects.extract_subject_lines("raw"),
        hashed_subjects.extract_subject_lines("raw", compat=True),
    )
    assert (
        strip_bodies(mail_df).select(*subject_cols).collect()
        == mail_df.select(*subject_cols).collect()
    )


def test_hash_bucket_matches_jvm_string_hash(spark):
    words = ["", "Win", "cash", "Win cash now", "polygenelubricants"]
    assert evaluate(spark, hash_bucket("value", 100), words) == [0, 72, 95, 49, 52]
    assert evaluate(spark, hash_bucket("value", 977), words) == [
        plain.bucket(w, 977) for w in words
    ]


def test_verdict_is_ham_for_ties_and_null_for_null_margin(spark):
    verdicts = evaluate(
        spark,
        verdict_from_margin(F.col("value")),
        [2e-9, 1e-9, 0.0, -1.0, None],
        "double",
    )
    assert verdicts == ["spam", "ham", "ham", "ham", None]


def test_timestamps_truncate_to_monday_and_slot_boundary(spark):
    timestamps = [timestamp_at(), timestamp_at(days=7, microseconds=-1)]
    assert (
        evaluate(spark, week_start("value"), timestamps, "timestamp_ntz")
        == [BASE_TIME.date()] * 2
    )
    slots = evaluate(spark, slot_start("value", 30), timestamps, "timestamp_ntz")
    assert slots == [timestamp_at(), timestamp_at(days=7, minutes=-30)]
