"""Tests for compatibility with Spark ML feature hashing and pipelines."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer

from mailsift import HashedFeatures, HashedModel, SubjectClassifier
from mailsift.errors import InputError
from mailsift.functions.verdicts import encode_label
from mailsift.operators.records import extract_distinct_subjects
from mailsift.queries import hashed, shared
from mailsift.sources.tables import read_tables, create_small_df
from tests.support.awkward_data import EDGE_CASE_WORDS
from tests.support.compare import assert_same_rows


def test_murmur3_buckets_match_hashing_tf(spark):
    words = [
        *EDGE_CASE_WORDS,
        *("subjectlines"[:size] for size in range(13)),
        "ÿ" * 301,
    ]
    features = HashedFeatures(999_983, hashing="murmur3")
    hashing_tf = HashingTF(numFeatures=999_983)
    buckets_df = create_small_df(spark, zip(words), "word string").select(
        "word", features.bucket("word")
    )
    assert_same_rows(buckets_df, [(word, hashing_tf.indexOf(word)) for word in words])
    with pytest.raises(InputError, match="hashing"):
        HashedFeatures(hashing="md5")


def test_saved_murmur3_model_matches_spark_ml_predictions(spark, sample_dir):
    stages = [
        RegexTokenizer(
            inputCol="subject", outputCol="words", pattern=" ", toLowercase=False
        ),
        HashingTF(inputCol="words", outputCol="features", numFeatures=100),
        NaiveBayes(predictionCol="theirs"),
    ]
    subjects_df = shared.corpus_subjects(spark, sample_dir).withColumn(
        "label", encode_label("label")
    )
    predictions_df = hashed.classify_murmur_hashed_model(spark, sample_dir).filter(
        "subject IS NOT NULL"
    )
    rows = Pipeline(stages=stages).fit(subjects_df).transform(predictions_df).collect()
    assert rows and all(row.prediction == row.theirs for row in rows)
    for row in rows:
        assert list(row.rawPrediction) == pytest.approx([row.log_ham, row.log_spam])


def test_reloaded_pipeline_preserves_params_and_predictions(
    spark, awkward_dir, tmp_path
):
    labeled_df, inbox_df = read_tables(spark, awkward_dir, "labeled_mail", "inbox_mail")
    classifier = SubjectClassifier(
        inputCol="text", buckets=37, compat=True, hashing="murmur3"
    )
    rename_stage = SQLTransformer(
        statement="SELECT * EXCEPT (raw), raw AS text FROM __THIS__"
    )
    fitted = Pipeline(stages=[rename_stage, classifier]).fit(
        labeled_df, {classifier.smoothing: 0.5}
    )
    fitted.save(f"{tmp_path}/pipeline")
    loaded = PipelineModel.load(f"{tmp_path}/pipeline")

    model = HashedModel.fit(
        extract_distinct_subjects(labeled_df, compat=True), classifier.features(), 0.5
    )
    assert loaded.stages[-1].hashed_model() == model
    expected_df = model.classify(inbox_df)
    assert_same_rows(
        loaded.transform(inbox_df).select(*expected_df.columns).distinct(), expected_df
    )
