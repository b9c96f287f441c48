"""Tests for decoding the displayed subject. All headers, valid or malformed, are synthetic."""

from __future__ import annotations

import re
from email.header import decode_header, make_header
from itertools import takewhile

from mailsift.functions.shown_subjects import shown_subject
from mailsift.queries import word
from mailsift.sources.tables import create_small_df
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.mail import read_rows

MALFORMED_ENCODED_WORDS = [
    "=?KOI8-R?Q?a?=",
    "=?utf-8?X?a?=",
    "=?utf-8?Q??=",
    "=?utf-8?Q?a b?=",
    "=?utf-8?Q?a=4?=",
    "=?utf-8?Q?=FF?=",
    "=?us-ascii?Q?=E9?=",
    "=?utf-8?B?aGk?=",
    "=?utf-8?B?a===?=",
    "=?utf-8?B?a*k=?=",
]
DISPLAYED_SUBJECT_CASES = {
    None: None,
    "": None,
    "From: a\n\nSubject: body": None,
    "\nSubject: body": None,
    " Subject: indented": None,
    "X-Subject: other\n Subject: folded into it": None,
    "Subject:": "",
    "sUbJeCt:first\rSubject: second": "first",
    "From: a\n \nSubject: one\r\n two\n\tthree\nTo: b": "one two\tthree",
    "Subject: =?UTF-8?b?w6k=?= \t\n =?iso-8859-1?q?=e9_=5F?= x =?US-ASCII?Q?y?=": "éé _ x y",
    "Subject: a==?utf-8?B?aGk=?==?utf-8?Q?_?=": "a=hi",
    "Subject: =?utf-8?Q?=3D=3Futf-8=3FQ=3Fa=3F=3D?=": "=?utf-8?Q?a?=",
    "Subject: =?utf-8?B?" + "YWFh" * 20_000 + "?=": "aaa" * 20_000,
    **{
        f"Subject: =?utf-8?Q?a?= {malformed} =?utf-8?Q?b?=": f"a {malformed} b"
        for malformed in MALFORMED_ENCODED_WORDS
    },
}


def test_subject_header_is_unfolded_and_decoded(spark):
    mail_df = create_small_df(spark, zip(DISPLAYED_SUBJECT_CASES), "raw string")
    assert (
        dict(mail_df.select("raw", shown_subject("raw")).collect())
        == DISPLAYED_SUBJECT_CASES
    )


def test_misread_subjects_finds_mismatched_parsed_and_displayed_subjects(
    spark, data_dir
):
    def decode_subject(raw: str | None) -> str | None:
        header = re.sub("\n(?=[ \t])", "", "\n".join(takewhile(bool, plain.lines(raw))))
        text = plain.first(re.findall("(?aim)^subject:(.*)", header))
        if text and "=?" in text:
            text = str(make_header(decode_header(text)))
        return text and text.strip(plain.TRIM_CHARS)

    reference_model = plain.WordModel(
        (m["label"], m["raw"]) for m in read_rows(data_dir, "labeled_mail")
    )
    expected = set()
    for row in read_rows(data_dir, "inbox_mail"):
        subjects = plain.first(plain.subjects(row["raw"])), decode_subject(row["raw"])
        parsed_tokens, displayed_tokens = (
            None if text is None else plain.tokens(text) for text in subjects
        )
        if parsed_tokens != displayed_tokens:
            verdicts = (
                None if s is None else reference_model.score(f"Subject: {s}")[2]
                for s in subjects
            )
            expected.add((row["msg_id"], *subjects, *verdicts))
    assert expected
    assert_same_rows(word.misread_subjects(spark, data_dir), expected)
