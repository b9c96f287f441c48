"""Queries that train, save and apply the hashed model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.labels import HAM, SPAM
from mailsift.models.hashed import HashedFeatures, HashedModel
from mailsift.models.ml_stages import SubjectClassifier
from mailsift.operators.records import deduplicate_messages
from mailsift.plans import hashed as jobs
from mailsift.queries.shared import (
    INBOX,
    corpus_subjects,
    fit_and_save_hashed_model,
    unpack_mail_files,
)
from mailsift.sources.scratch import new_scratch_path
from mailsift.sources.tables import read_tables, table_path

_VERDICT_COLUMNS = ("subject", "log_spam", "log_ham", "prediction", "verdict")
_HOLDOUT_COLUMNS = ("side", "log_spam", "log_ham", "verdict", "accuracy_pct")


def build_hashed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the hashed model from 60% of the subjects, and score all of them with it."""
    return _build(spark, data_dir, compat=False).select(
        "subject", "label", *_HOLDOUT_COLUMNS
    )


def build_hashed_model_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hashed model in legacy mode, treating each whole subject as one term."""
    bucket = HashedFeatures().bucket("subject").alias("bucket")
    subjects = _build(spark, data_dir, compat=True)
    return subjects.select("subject", "label", bucket, *_HOLDOUT_COLUMNS)


def classify_hashed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every incoming message with a saved hashed model trained on all subjects."""
    return _classify(spark, data_dir, fit_and_save_hashed_model(spark, data_dir))


def classify_hashed_model_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify in legacy mode: score hashed words with a model trained on whole-subject hashes."""
    return _classify(
        spark, data_dir, fit_and_save_hashed_model(spark, data_dir, compat=True)
    )


def classify_murmur_hashed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and apply a hashed model that uses the same buckets as Spark ML's ``HashingTF``."""
    model_path = new_scratch_path(spark, "model")
    labeled_path = table_path(data_dir, "labeled_mail")
    jobs.build_hashed_model(
        spark, model_path, table=labeled_path, train_share=1, hashing="murmur3"
    )
    return _classify(spark, data_dir, model_path)


def classify_with_ml_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hashed model in a Spark ML pipeline, save and reload it, and classify the inbox."""
    labeled, inbox = read_tables(spark, data_dir, "labeled_mail", "inbox_mail")
    path = new_scratch_path(spark, "pipeline")
    Pipeline(stages=[SubjectClassifier()]).fit(labeled).save(path)
    verdicts = PipelineModel.load(path).transform(inbox)
    return deduplicate_messages(verdicts.select("msg_id", *_VERDICT_COLUMNS))


def hashed_folders_to_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a hashed model from class folders, then classify an inbox folder."""
    root = unpack_mail_files(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    jobs.build_hashed_model(
        spark,
        model_path,
        ham_folder=f"{root}/{HAM}",
        spam_folder=f"{root}/{SPAM}",
        train_share=1,
    )
    verdicts = jobs.classify_with_hashed_model(
        spark, model_path, new_scratch_path(spark, "verdicts"), folder=f"{root}/{INBOX}"
    )
    return verdicts.selectExpr("msg_id AS file_path", *_VERDICT_COLUMNS)


def write_subjects_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct cleaned subjects as text per class, and read them back."""
    path = new_scratch_path(spark, "subjects")
    jobs.write_subject_parts(corpus_subjects(spark, data_dir), path)
    return jobs.read_subject_parts(spark, path)


def labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct subjects as labeled feature vectors of hashed word counts."""
    features = HashedFeatures()
    return features.vectorize(corpus_subjects(spark, data_dir)).select(
        "subject",
        "label",
        vector_to_array(F.col("features")).alias("features"),
        features.bucket("subject").alias("whole_bucket"),
    )


def fit_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hashed model on all subjects, save and reload it, and return its parameters."""
    return HashedModel.load(
        spark, fit_and_save_hashed_model(spark, data_dir)
    ).parameters(spark)


def _build(spark: SparkSession, data_dir: str, compat: bool) -> DataFrame:
    labeled_path = table_path(data_dir, "labeled_mail")
    result = jobs.build_hashed_model(
        spark, new_scratch_path(spark, "model"), table=labeled_path, compat=compat
    )
    return result.subjects.withColumn(
        "accuracy_pct", F.lit(result.accuracy_pct).cast("double")
    )


def _classify(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    output_path = new_scratch_path(spark, "verdicts")
    inbox_path = table_path(data_dir, "inbox_mail")
    verdicts = jobs.classify_with_hashed_model(
        spark, model_path, output_path, table=inbox_path
    )
    return verdicts.select("msg_id", *_VERDICT_COLUMNS)
