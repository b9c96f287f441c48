"""Tests for building, scoring, saving and loading the hashed model."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes

from mailsift import HashedFeatures, HashedModel, build_hashed_model
from mailsift.errors import InputError, ModelError, OutputExistsError, TrainingDataError
from mailsift.operators.records import extract_distinct_subjects
from mailsift.plans.hashed import write_subjects
from mailsift.sources.tables import read_table, create_small_df
from tests.support.compare import assert_same_rows
from tests.support.mail import SMALL_CORPUS, frame, make_labeled_rows, write_rows


def make_subjects_df(spark, corpus=SMALL_CORPUS):
    return extract_distinct_subjects(
        frame(spark, "labeled_mail", make_labeled_rows(corpus))
    )


def test_conflicting_subject_labels_resolve_to_ham_regardless_of_counts(spark):
    corpus = [
        ("spam", "Hello!"),
        ("spam", "Hello!"),
        ("ham", "Hello"),
        ("spam", "hello"),
    ]
    assert_same_rows(
        make_subjects_df(spark, corpus), [("Hello", "ham"), ("hello", "spam")]
    )


def test_compat_model_predicts_training_labels_only_for_untokenized_subjects(spark):
    subjects = make_subjects_df(spark)
    model = HashedModel.fit(subjects, HashedFeatures(compat=True))
    assert model.log_prior("ham") == pytest.approx(math.log(5 / 9))

    untokenized, tokenized = (
        {row.subject: row for row in model.score(subjects, as_trained).collect()}
        for as_trained in (True, False)
    )
    assert all(row.verdict == row.label for row in untokenized.values())
    assert {row.verdict for row in tokenized.values()} == {"ham"}
    for rows, expected in (
        (untokenized, (-4.752512, -5.232178)),
        (tokenized, (-14.715117, -14.520959)),
    ):
        row = rows["Win cash now"]
        assert (row.log_spam, row.log_ham) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(("buckets", "smoothing"), [(100, 1.0), (1000, 0.1)])
def test_model_matches_spark_ml_naive_bayes(spark, sample_dir, buckets, smoothing):
    features = HashedFeatures(buckets)
    subjects = extract_distinct_subjects(read_table(spark, sample_dir, "labeled_mail"))
    model = HashedModel.fit(subjects, features, smoothing)
    train_df = features.vectorize(subjects)
    ml_model = NaiveBayes(smoothing=smoothing).fit(train_df)

    labels = ("ham", "spam")
    np.testing.assert_allclose(
        [model.log_prior(c) for c in labels], ml_model.pi.toArray()
    )
    np.testing.assert_allclose(
        [model.log_weights(c) for c in labels], ml_model.theta.toArray()
    )
    assert_same_rows(
        model.score(subjects).select("subject", "prediction"),
        ml_model.transform(train_df).select("subject", "prediction"),
    )


def test_build_saves_settings_and_does_not_overwrite_existing_model(spark, tmp_path):
    table = write_rows(tmp_path / "mail.parquet", "labeled_mail", make_labeled_rows())
    path = str(tmp_path / "model")
    build = build_hashed_model(
        spark, path, table=table, train_share=1, buckets=7, compat=True
    )
    assert (build.messages_read, build.accuracy_pct) == ({"spam": 3, "ham": 4}, None)

    with pytest.raises(OutputExistsError):
        build_hashed_model(spark, path, table=table, train_share=1)
    loaded = HashedModel.load(spark, path)
    assert loaded == build.model and loaded.features == HashedFeatures(7, compat=True)


@pytest.mark.parametrize(
    ("corpus", "share"),
    [([], 1), ([("spam", "a"), ("ham", "a")], 1), (SMALL_CORPUS, 0)],
)
def test_build_requires_both_classes_in_training_set(spark, tmp_path, corpus, share):
    table = write_rows(
        tmp_path / "mail.parquet", "labeled_mail", make_labeled_rows(corpus)
    )
    with pytest.raises(TrainingDataError, match="both classes"):
        build_hashed_model(
            spark, str(tmp_path / "model"), table=table, train_share=share
        )
    with pytest.raises(ModelError, match="no model"):
        HashedModel.load(spark, str(tmp_path / "model"))


def test_write_subjects_preserves_blank_subjects_and_overwrites_files(spark, tmp_path):
    write_subjects(make_subjects_df(spark), str(tmp_path))
    rows = [("", "spam"), ("  ", "ham"), (" padded ", "ham")]
    subjects = create_small_df(spark, rows, "subject string, label string")
    assert_same_rows(write_subjects(subjects, str(tmp_path)), rows)


def test_relabeled_subject_is_not_duplicated_after_failed_write(spark, tmp_path):
    def read_output_files() -> dict[str, str]:
        return {file.name: file.read_text() for file in tmp_path.rglob("*")}

    (tmp_path / "notes").write_text("unrelated")
    subjects = create_small_df(spark, [("x", "spam")], "subject string, label string")
    write_subjects(subjects, str(tmp_path))
    subject_expr = "IF(id < 8, 'y', raise_error('crash')) AS subject"
    failing_df = spark.range(9, numPartitions=1).selectExpr(
        subject_expr, "'ham' AS label"
    )
    with pytest.raises(Exception, match="crash"):
        write_subjects(failing_df, str(tmp_path))
    assert read_output_files() == {
        "ham.txt": "",
        "spam.txt": "x\n",
        "notes": "unrelated",
    }
    write_subjects(subjects.replace("spam", "ham"), str(tmp_path))
    assert read_output_files() == {
        "ham.txt": "x\n",
        "spam.txt": "",
        "notes": "unrelated",
    }


@pytest.mark.parametrize("buckets", [0, 2**20 + 1])
def test_rejects_out_of_range_bucket_count(buckets):
    with pytest.raises(InputError):
        HashedFeatures(buckets)
