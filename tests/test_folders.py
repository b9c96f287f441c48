"""Tests for mail folder ingestion and end-to-end folder jobs."""

from __future__ import annotations

import uuid

import pytest

from mailsift import build_word_model
from mailsift.plans.folders import import_folders
from mailsift.queries import hashed, streams, text_steps, word
from mailsift.sources.folders import read_files, read_folders, unpack_files
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.mail import frame, read_rows


@pytest.fixture
def folders(data_dir) -> dict[str, dict[str, str]]:
    files = read_rows(data_dir, "mail_files")
    return {
        name: plain.get_folder_messages(files, name)
        for name in ("ham", "spam", "inbox")
    }


def filed(folders) -> list[tuple[str, str, str]]:
    return [
        (path, label, raw)
        for label in ("ham", "spam")
        for path, raw in folders[label].items()
    ]


def expected_word_verdicts(
    model: plain.WordModel, inbox: dict[str, str]
) -> list[tuple]:
    return [
        (p, plain.first(plain.subjects(raw)), *model.score(raw))
        for p, raw in inbox.items()
    ]


def test_reads_folders_into_table(spark, data_dir, folders):
    messages = [
        *filed(folders),
        *((path, None, raw) for path, raw in folders["inbox"].items()),
    ]
    expected = [(*row, len(plain.lines(row[2]))) for row in messages]
    assert_same_rows(word.read_mail_folders(spark, data_dir), expected)


def test_reads_folders_separately_and_unions_classes(spark, data_dir, folders):
    assert_same_rows(text_steps.read_labeled_mail(spark, data_dir), filed(folders))
    assert_same_rows(
        text_steps.read_unlabeled_mail(spark, data_dir), folders["inbox"].items()
    )
    assert_same_rows(
        text_steps.union_classes(spark, data_dir).drop("line_no"),
        [
            (path, label, s)
            for path, label, raw in filed(folders)
            for s in plain.subjects(raw)
        ],
    )


def test_word_classifier_end_to_end(spark, data_dir, folders):
    model = plain.WordModel(row[1:] for row in filed(folders))
    expected = expected_word_verdicts(model, folders["inbox"])
    assert_same_rows(word.word_folders_to_verdicts(spark, data_dir), expected)


def test_hashed_classifier_end_to_end(spark, data_dir, folders):
    model = plain.HashedModel([row[1:] for row in filed(folders)])
    expected = []
    for path, raw in folders["inbox"].items():
        *scores, verdict = model.score(raw)
        subject = plain.first(plain.extract_cleaned_subjects(raw))
        expected.append(
            (path, subject, *scores, {"spam": 1.0, "ham": 0.0}.get(verdict), verdict)
        )
    assert_same_rows(hashed.hashed_folders_to_verdicts(spark, data_dir), expected)


def test_folder_stream_emits_one_verdict_per_file(spark, data_dir, folders):
    model = plain.WordModel(
        (m["label"], m["raw"]) for m in read_rows(data_dir, "labeled_mail")
    )
    expected = expected_word_verdicts(model, folders["inbox"])
    assert_same_rows(streams.stream_folder_verdicts(spark, data_dir), expected)


def test_wildcards_and_colons_in_paths_are_treated_literally(spark, tmp_path):
    root = tmp_path / "mail [1] 100% {a,b}*"
    names = ["ham/one [1]:2,S", "ham/_metadata", "ham/_a=b", "ham/day=1/two"]
    archive = frame(spark, "mail_files", [(name, b"text") for name in names])
    assert unpack_files(archive, str(root)) == 4
    assert_same_rows(
        read_folders(spark, {f"{root}/ham/": "ham"}), [(names[0], "ham", "text")]
    )


def test_reads_folders_from_hadoop_only_filesystem(spark, tmp_path):
    files = [
        ("ham/1", b"caf\xe9"),
        ("ham/2", b""),
        ("ham/_3", b"x"),
        ("ham/day=1/4", b"x"),
    ]
    unpack_files(frame(spark, "mail_files", files), str(tmp_path))
    mount = f"mount{uuid.uuid4().hex}"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount}.link./mail", tmp_path.as_uri())
    mail = read_folders(
        spark, {f"viewfs://{mount}/mail/ham": "ham"}, word.MAIL_CHARSETS
    )
    assert_same_rows(mail, [("ham/1", "ham", "café", "ISO-8859-1")])


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="lies outside"):
        unpack_files(
            frame(spark, "mail_files", [("../escaped", b"x")]), str(tmp_path / "root")
        )
    assert not (tmp_path / "escaped").exists()


def test_builds_model_from_imported_folders(spark, tmp_path):
    files = [("good/1", b"Subject: notes"), ("junk/1", b"Subject: win win")]
    unpack_files(frame(spark, "mail_files", files), str(tmp_path))
    labels = {f"{tmp_path}/good": "ham", f"{tmp_path}/junk": "spam"}
    import_folders(spark, labels, f"{tmp_path}/table")
    build = build_word_model(spark, f"{tmp_path}/model", table=f"{tmp_path}/table")
    assert_same_rows(build.model.terms, [("notes", 0, 1), ("win", 2, 0)])


def test_classifies_all_listed_files_regardless_of_location(spark, data_dir):
    corpus = [(m["label"], m["raw"]) for m in read_rows(data_dir, "labeled_mail")]
    word_model = plain.WordModel(corpus)
    hashed_model = plain.HashedModel(corpus)
    expected = []
    for file in read_rows(data_dir, "mail_files"):
        raw = file["file_bytes"].decode(errors="replace")
        subject = plain.first(plain.extract_cleaned_subjects(raw))
        verdict = hashed_model.score(raw)[2]
        (row,) = expected_word_verdicts(word_model, {file["file_path"]: raw})
        expected.append(
            (*row, subject, {"spam": 1.0, "ham": 0.0}.get(verdict), verdict)
        )
    assert_same_rows(word.classify_message_files(spark, data_dir), expected)


def test_missing_file_error_includes_path(spark, tmp_path):
    paths = frame(spark, "mail_files", [(f"{tmp_path}/gone.eml", b"")])
    with pytest.raises(
        Exception, match=f"cannot read the message file {tmp_path}/gone.eml"
    ):
        read_files(paths).collect()
