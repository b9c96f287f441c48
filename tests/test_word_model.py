"""Tests for building, scoring, saving and loading the word model."""

from __future__ import annotations

import math
import uuid
from pathlib import Path

import pytest

from mailsift import (
    WordModel,
    build_word_model,
    classify_texts,
    classify_with_word_model,
)
from mailsift.errors import (
    InputError,
    ModelError,
    OutputExistsError,
    TrainingDataError,
    UnknownTermError,
)
from mailsift.models.word import WordStats
from mailsift.operators.records import build_training_records
from mailsift.session import changed_settings
from mailsift.sources.snapshots import Snapshot
from mailsift.sources.tables import create_small_df
from tests.support.compare import assert_same_rows
from tests.support.mail import (
    SMALL_CORPUS,
    frame,
    make_inbox_rows,
    make_labeled_rows,
    write_rows,
)

# (subject, log_spam, log_ham, default verdict, compat verdict) for a model fit on SMALL_CORPUS.
SCORED_SUBJECTS = [
    ("win free cash", -7.913430, -10.006577, "spam", "spam"),
    ("meeting notes", -7.390181, -5.135204, "ham", "ham"),
    ("free now", -6.003887, -5.946134, "ham", "ham"),
    ("win lottery", -6.003887, -7.332429, "spam", "spam"),
    ("!!!", -0.798508, -0.597837, "ham", "ham"),
    (" ".join(["win"] * 53), -102.004260, -179.064516, "spam", "spam"),
    (" ".join(["win"] * 54), -103.913803, -182.431812, "spam", "ham"),
]


def fit(spark, corpus=SMALL_CORPUS, compat=False, path=None) -> WordModel:
    mail_df = frame(spark, "labeled_mail", make_labeled_rows(corpus))
    return WordModel.fit(
        build_training_records(mail_df, compat), compat, path and str(path)
    )


def classify(spark, model: WordModel, *subjects: str) -> list:
    inbox_df = frame(spark, "inbox_mail", make_inbox_rows(*subjects))
    return model.classify(inbox_df).orderBy("msg_id").collect()


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("word") / "model"
    fit(spark, path=path)
    return str(path)


def test_priors_and_sizes_use_distinct_term_counts(spark, tmp_path):
    table_path = write_rows(
        tmp_path / "mail.parquet", "labeled_mail", make_labeled_rows()
    )
    build = build_word_model(spark, str(tmp_path / "model"), table=table_path)
    assert build.model.stats == WordStats(9, 11, 18, p_spam=0.45, p_ham=0.55)
    assert build.accuracy == 1
    common_terms_df = build.model.terms.filter("term IN ('win', 'free', 'notes')")
    assert_same_rows(common_terms_df, [("win", 3, 0), ("free", 1, 1), ("notes", 0, 2)])


def test_log_scores_and_compat_product_underflow(spark):
    subjects = [case[0] for case in SCORED_SUBJECTS]
    default_rows, compat_rows = (
        classify(spark, fit(spark, compat=c), *subjects) for c in (False, True)
    )
    for case, row, compat_row in zip(
        SCORED_SUBJECTS, default_rows, compat_rows, strict=True
    ):
        assert (row.log_spam, row.log_ham) == pytest.approx(case[1:3], abs=1e-6)
        assert (row.verdict, compat_row.verdict) == case[3:]
    assert (compat_rows[-1].score_spam, compat_rows[-1].score_ham) == (0, 0)


@pytest.mark.parametrize("compat", [False, True])
def test_tie_is_classified_as_ham(spark, compat):
    model = fit(spark, [("spam", "a"), ("ham", "a")], compat)
    assert classify(spark, model, "a")[0].verdict == "ham"


def test_compat_vocab_size_counts_untrimmed_tokens(spark):
    model = fit(spark, [("spam", "x \ta a"), ("ham", "b  b")], compat=True)
    assert (model.stats.spam_terms, model.stats.ham_terms, model.stats.vocab_size) == (
        2,
        2,
        5,
    )
    assert model.terms.count() == 4


def test_very_long_subject_is_scored_without_truncation(spark, model_path):
    (row,) = classify(spark, WordModel.load(spark, model_path), "win " * 500_000)
    assert row.log_spam == pytest.approx(math.log(0.45) + 500_000 * math.log(4 / 27))
    assert len(row.subject) == 1_999_999


@pytest.mark.parametrize(
    "corpus", [[], [("spam", "win")], [("spam", "win"), ("ham", "!!!")]]
)
def test_failed_build_preserves_existing_model(spark, tmp_path, corpus):
    existing_model = fit(spark, path=tmp_path)
    with pytest.raises(TrainingDataError, match="both classes"):
        fit(spark, corpus, path=tmp_path)
    assert WordModel.load(spark, str(tmp_path)).stats == existing_model.stats


def test_rebuild_overwrites_model_and_settings(spark, tmp_path):
    fit(spark, path=tmp_path)
    fit(spark, [("spam", "a"), ("ham", "b")], compat=True, path=tmp_path)
    loaded_model = WordModel.load(spark, str(tmp_path))
    assert loaded_model.compat
    assert_same_rows(loaded_model.lookup.table, [("a", 1, 0), ("b", 0, 1)])


def test_load_raises_descriptive_errors(spark, tmp_path):
    with pytest.raises(ModelError, match="no model"):
        WordModel.load(spark, str(tmp_path / "absent"))

    Snapshot.blank(spark, str(tmp_path / "other")).with_info(kind="hashed").publish()
    with pytest.raises(ModelError, match="does not hold a word model"):
        WordModel.load(spark, str(tmp_path / "other"))

    (tmp_path / "other" / "_versions" / "1.json").write_text("{ cut off on purpose")
    with pytest.raises(ModelError, match="unreadable"):
        WordModel.load(spark, str(tmp_path / "other"))


@pytest.mark.parametrize("compat", [False, True])
def test_text_format_round_trip_preserves_scores(spark, tmp_path, compat):
    file = tmp_path / "models [new]" / "model.txt"
    fit(spark, [("spam", "older"), ("ham", "model")]).export_text(str(file))
    model = fit(spark, [*SMALL_CORPUS, ("ham", "café - crème")], compat)
    model.export_text(str(file))

    lines = file.read_bytes().decode().split("\n")
    stats = model.stats
    assert [float(line) for line in lines[:2]] == [stats.p_ham, stats.p_spam]
    assert lines[2:5] == [
        str(n) for n in (stats.spam_terms, stats.ham_terms, stats.vocab_size)
    ]
    assert lines.count("win;3;0") == 1 and len(lines) == 5 + 20 + 1
    assert [path.name for path in file.parent.iterdir()] == ["model.txt"]

    loaded_model = WordModel.load(spark, str(file), compat_text=compat)
    subjects = ("win cash", "café older")
    assert classify(spark, loaded_model, *subjects) == classify(spark, model, *subjects)


def test_duplicate_terms_keep_last_line_across_file_splits(spark, tmp_path):
    term_lines = "".join(f"win;{n};0\r\nterm{n};1;1\r\n" for n in range(3000))
    file = tmp_path / "model.txt"
    file.write_bytes(
        f"5.0E-1\r\n0.5\r\n7\r\n8\r\n9\r\n{term_lines};1;1\r\n\r\nwin;x;1".encode()
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        model = WordModel.load(spark, str(file))
    assert model.stats == WordStats(7, 8, 9, 0.5, 0.5)
    assert_same_rows(model.terms.filter("term = 'win'"), [("win", 2999, 0)])
    assert model.size.rows == 3001


@pytest.mark.parametrize("text", ["", "0.5\n0.5\n1\n1\n", "NaN\nNaN\n0\n0\n0\n"])
def test_rejects_text_model_with_invalid_header(spark, tmp_path, text):
    (tmp_path / "model.txt").write_text(text)
    with pytest.raises(ModelError, match="unusable"):
        WordModel.load(spark, str(tmp_path / "model.txt"))


def test_rejects_text_model_that_spark_treats_as_hidden(spark, tmp_path):
    (tmp_path / "_model.txt").write_text("0.5\n0.5\n1\n1\n1\nwin;1;0\n")
    with pytest.raises(ModelError, match="hidden"):
        WordModel.load(spark, str(tmp_path / "_model.txt"))


def test_model_round_trips_on_filesystem_without_concat(spark, tmp_path):
    mount = f"mount{uuid.uuid4().hex}"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount}.link./models", tmp_path.as_uri())
    folder, file = (
        f"viewfs://{mount}/models/{name}" for name in ("folder", "model.txt")
    )

    model = fit(spark, path=folder)
    for _ in range(2):
        WordModel.load(spark, folder).export_text(file)
    assert_same_rows(WordModel.load(spark, file).terms, model.terms)


def test_export_does_not_overwrite_directory(spark, model_path, tmp_path):
    with pytest.raises(OutputExistsError):
        WordModel.load(spark, model_path).export_text(str(tmp_path))


def test_unknown_term_policy_fails_job_or_withholds_verdict(
    spark, model_path, tmp_path
):
    table_path = write_rows(
        tmp_path / "in.parquet", "inbox_mail", make_inbox_rows("win", "win zebra apple")
    )
    output_path = str(tmp_path / "verdicts")
    with pytest.raises(UnknownTermError, match="102.*zebra"):
        classify_with_word_model(
            spark, model_path, output_path, table=table_path, unknown="fail"
        )
    assert not Snapshot.latest(spark, output_path).version

    verdicts_df = classify_with_word_model(
        spark, model_path, output_path, table=table_path, unknown="hold"
    )
    assert_same_rows(
        verdicts_df.select(
            "msg_id", "status", "unknown_tokens", "first_unknown", "verdict"
        ),
        [(101, "ok", 0, None, "spam"), (102, "unknown_term", 2, "zebra", None)],
    )
    assert list(Path(output_path).glob("*/status=unknown_term"))


def test_missing_msg_id_raises_instead_of_collapsing_rows(spark, model_path, tmp_path):
    table_path = str(tmp_path / "in")
    frame(spark, "inbox_mail", make_inbox_rows("a", "b")).drop("msg_id").write.parquet(
        table_path
    )
    with pytest.raises(Exception, match="without a msg_id"):
        classify_with_word_model(
            spark, model_path, str(tmp_path / "out"), table=table_path
        )


@pytest.mark.parametrize(
    "inputs",
    [
        {},
        {"ham_folder": "ham"},
        {"table": "absent"},
        {"table": "t", "ham_folder": "ham", "spam_folder": "spam"},
        {"ham_folder": "ham", "spam_folder": "ham"},
        {"ham_folder": "ham", "spam_folder": "absent"},
    ],
)
def test_rejects_missing_or_conflicting_inputs(spark, tmp_path, inputs):
    (tmp_path / "ham").mkdir()
    paths = {name: str(tmp_path / value) for name, value in inputs.items()}
    with pytest.raises(InputError):
        build_word_model(spark, str(tmp_path / "model"), **paths)


def test_classify_texts_supports_custom_column_names(spark):
    rows = [
        ("a", "win\ncash", "spam"),
        ("b", "hi", "ham"),
        ("c", "Cash", "?"),
        ("d", None, None),
    ]
    texts_df = create_small_df(
        spark, rows, "term string, tokens string, verdict string"
    )
    scored_df = classify_texts(
        texts_df, id_column="term", text_column="tokens", label_column="verdict"
    )
    assert_same_rows(
        scored_df.select("term", "token_count", "verdict"),
        [("c", 1, "spam"), ("d", None, None)],
    )
