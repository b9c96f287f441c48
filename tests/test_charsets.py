"""Tests for mail charset decoding. All messages and malformed byte sequences are synthetic."""

from __future__ import annotations

import pytest

from mailsift import build_hashed_model, build_word_model, classify_with_word_model
from mailsift.errors import InputError
from mailsift.operators.reading import count_charsets_by_folder
from mailsift.queries import word
from mailsift.sources.charsets import Charsets
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.mail import message, read_rows

CORPUS = [
    ("ham", "Café für Zoë"),
    ("ham", "Grüße"),
    ("spam", "GRÖßE été"),
    ("spam", "win"),
]


def write_class_folders(root, *encodings: str) -> dict[str, str]:
    for index, (label, subject) in enumerate(CORPUS):
        (root / label).mkdir(parents=True, exist_ok=True)
        content = message(subject).encode(encodings[index % len(encodings)])
        (root / label / str(index)).write_bytes(content)
    return {"ham_folder": f"{root}/ham", "spam_folder": f"{root}/spam"}


@pytest.mark.parametrize(
    "content, names, expected",
    [
        (b"caf\xc3\xa9", ["UTF-8", "ISO-8859-1"], ("café", "UTF-8")),
        (
            b"caf\xc3\xa9 \xe9\x80",
            ["UTF-8", "ISO-8859-1"],
            ("cafÃ© é\x80", "ISO-8859-1"),
        ),
        (b"\xed\xa0\x80", ["UTF-8", "windows-1252"], ("í\xa0€", "windows-1252")),
        (b"\xef\xbb\xbf e\xcc\x81\r\n", "UTF-8", ("﻿ é\r\n", "UTF-8")),
        (b"\x93\xfa\x96\x7b", ["US-ASCII", "Shift_JIS"], ("日本", "Shift_JIS")),
        (b"a\xf0\x9f b\xff", None, ("a� b�", None)),
    ],
)
def test_decodes_with_first_charset_valid_for_entire_file(content, names, expected):
    assert Charsets.of(names).decode(content) == expected


@pytest.mark.parametrize("name", ["klingon", "base64", " "])
def test_unknown_charset_fails_fast(spark, tmp_path, name):
    folders = write_class_folders(tmp_path, "utf-8")
    with pytest.raises(InputError, match=f"unknown charset '{name}'"):
        build_word_model(
            spark, f"{tmp_path}/model", charsets=["UTF-8", name], **folders
        )


def test_latin_1_and_utf_8_folders_train_same_model(spark, tmp_path):
    def build(name: str, *encodings: str, **options):
        folders = write_class_folders(tmp_path / name, *encodings)
        return build_word_model(spark, f"{tmp_path}/{name}/model", **folders, **options)

    utf8_build = build("twin", "utf-8")
    mixed_build = build("mixed", "latin-1", "utf-8", charsets=word.MAIL_CHARSETS)
    assert mixed_build.model.stats == utf8_build.model.stats
    assert_same_rows(mixed_build.model.terms, utf8_build.model.terms)
    assert mixed_build.charsets_read == dict.fromkeys(
        ("ham", "spam"), {"UTF-8": 1, "ISO-8859-1": 1}
    )
    assert ("gr��e", 1, 1) in map(tuple, build("bare", "latin-1").model.terms.collect())

    sources = {
        "folder": [f"{tmp_path}/mixed/ham", f"{tmp_path}/twin/spam"],
        "charsets": "UTF-8",
    }
    verdicts = classify_with_word_model(
        spark, f"{tmp_path}/twin/model", f"{tmp_path}/v", **sources
    )
    counts = count_charsets_by_folder(verdicts)
    assert counts == {"ham": {"UTF-8": 1, "malformed": 1}, "spam": {"UTF-8": 2}}


def test_hashed_build_accepts_charsets_for_folders_but_not_tables(spark, tmp_path):
    folders = write_class_folders(tmp_path, "utf-16")
    model_path = f"{tmp_path}/model"
    with pytest.raises(InputError, match="decoded already"):
        build_hashed_model(spark, model_path, table=str(tmp_path), charsets="UTF-16")
    build = build_hashed_model(
        spark, model_path, train_share=1, charsets="UTF-16", **folders
    )
    assert build.charsets_read == dict.fromkeys(("ham", "spam"), {"UTF-16": 2})
    assert build.subjects.filter("subject = 'win'").count() == 1


def test_mixed_charset_verdicts_match_reference_on_decoded_text(spark, data_dir):
    files = read_rows(data_dir, "mail_files")
    messages = []
    bytes_by_path = {file["file_path"]: file["file_bytes"] for file in files}
    for label in ("ham", "spam", None):
        for path, lossy_text in plain.get_folder_messages(
            files, label or "inbox"
        ).items():
            charset = (
                "UTF-8" if lossy_text.encode() == bytes_by_path[path] else "ISO-8859-1"
            )
            messages.append((path, label, charset, bytes_by_path[path].decode(charset)))
    model = plain.WordModel((label, raw) for _, label, _, raw in messages)
    expected = [
        (*row, plain.first(plain.subjects(raw)), *model.score(raw))
        for *row, raw in messages
    ]
    assert {row[2] for row in expected} == set(word.MAIL_CHARSETS)
    assert_same_rows(word.mixed_charset_folders_to_verdicts(spark, data_dir), expected)
