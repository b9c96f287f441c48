"""Entry points for building a hashed model and classifying mail with it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.labels import CLASSES, HAM, SPAM
from mailsift.models.hashed import (
    DEFAULT_BUCKETS,
    DEFAULT_TRAIN_SHARE,
    HashedFeatures,
    HashedModel,
    create_model_draft,
)
from mailsift.operators.metrics import accuracy
from mailsift.operators.reading import CharsetCounts, MessageCounter
from mailsift.operators.sampling import (
    DEFAULT_SEED,
    TEST,
    TRAIN,
    filter_split,
    random_split,
)
from mailsift.plans import VERDICTS_TABLE
from mailsift.sources.charsets import CharsetNames
from mailsift.sources.files import Location
from mailsift.sources.mail import MessageFiles, read_incoming_mail, labeled_input
from mailsift.sources.snapshots import publish_table
from mailsift.sources.text_files import write_text_files
from mailsift.sources.text_parts import read_text_parts, write_text_parts

logger = logging.getLogger(__name__)

SUBJECTS_TABLE = "subjects"
LIST_SUFFIX = ".txt"


@dataclass(frozen=True)
class HashedBuild:
    """A newly trained hashed model and its build metrics."""

    model: HashedModel
    messages_read: dict[str, int]
    # Every distinct subject with its label, train/test split, scores and verdict.
    subjects: DataFrame
    # Test set accuracy as a percentage; None if all subjects were used for training.
    accuracy_pct: float | None
    # Message counts per class and charset, if charsets were given.
    charsets_read: CharsetCounts


def write_subject_parts(subjects: DataFrame, path: str) -> None:
    """Overwrite the ham and spam folders with text part files, for any number of subjects."""
    folder = Location(subjects.sparkSession, path)
    write_text_parts(subjects.select("label", "subject"), folder, CLASSES)


def read_subject_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_subject_parts`` as one ``subject, label`` row per line."""
    lines = read_text_parts(Location(spark, path), CLASSES)
    return lines.selectExpr("line AS subject", "name AS label")


def write_subjects(subjects: DataFrame, path: str) -> DataFrame:
    """Write subjects to ham.txt and spam.txt, one per line, and return the rows read back.

    Each existing list is replaced atomically once both new files are complete. Other files in
    the folder are not modified.
    """
    spark = subjects.sparkSession
    lines = subjects.select(F.concat("label", F.lit(LIST_SUFFIX)), "subject")
    write_text_files(
        lines, Location(spark, path), {label + LIST_SUFFIX: "" for label in CLASSES}
    )
    return read_subjects(spark, path)


def has_subject_files(folder: Location) -> bool:
    """Return whether the folder contains both ham.txt and spam.txt."""
    return all((folder / (label + LIST_SUFFIX)).is_file() for label in CLASSES)


def read_subjects(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's ham.txt and spam.txt as one ``subject, label`` row per line."""

    def read_subject_file(label: str) -> DataFrame:
        lines = spark.read.text((Location(spark, path) / (label + LIST_SUFFIX)).pattern)
        return lines.select(
            F.col("value").alias("subject"), F.lit(label).alias("label")
        )

    return read_subject_file(HAM).union(read_subject_file(SPAM))


def build_hashed_model(
    spark: SparkSession,
    model_path: str,
    *,
    table: str | None = None,
    ham_folder: str | None = None,
    spam_folder: str | None = None,
    subjects_path: str | None = None,
    train_share: float = DEFAULT_TRAIN_SHARE,
    buckets: int = DEFAULT_BUCKETS,
    smoothing: float = 1.0,
    compat: bool = False,
    seed: int = DEFAULT_SEED,
    hashing: str = "jvm",
    charsets: CharsetNames = None,
) -> HashedBuild:
    """Train a hashed model on a random split of the distinct subjects and evaluate it on the rest.

    The subjects are also written as text per class, by default inside the model's folder. An
    existing model is never overwritten.
    """
    features = HashedFeatures(buckets, compat, hashing)
    counter = MessageCounter(charsets)
    create_model_draft(spark, model_path)
    mail = labeled_input(spark, table, ham_folder, spam_folder, charsets)
    subjects = counter.stage_subjects(mail, compat)
    logger.info(
        "messages read per class: %s", counter.by_charset() or counter.by_class()
    )

    write_subject_parts(subjects, subjects_path or f"{model_path}/{SUBJECTS_TABLE}")
    split_df = random_split(subjects, ["subject"], train_share, seed)
    model = HashedModel.fit(filter_split(split_df, TRAIN), features, smoothing)
    test_predictions = model.score(filter_split(split_df, TEST), as_trained=True)
    test_accuracy = accuracy(test_predictions) if train_share < 1 else None
    accuracy_pct = None if test_accuracy is None else 100 * test_accuracy

    model.save(spark, model_path)
    logger.info(
        "hashed model saved at %s; holdout accuracy %s%%", model_path, accuracy_pct
    )
    scored_df = model.score(split_df, as_trained=True)
    return HashedBuild(
        model, counter.by_class(), scored_df, accuracy_pct, counter.by_charset()
    )


def classify_with_hashed_model(
    spark: SparkSession,
    model_path: str,
    output_path: str,
    *,
    table: str | None = None,
    folder: str | Sequence[str] | None = None,
    files: MessageFiles | None = None,
    charsets: CharsetNames = None,
) -> DataFrame:
    """Classify mail from a table, folders or files with a saved model, and publish the verdicts."""
    model = HashedModel.load(spark, model_path)
    verdicts = model.classify(read_incoming_mail(spark, table, folder, files, charsets))
    return publish_table(verdicts, output_path, VERDICTS_TABLE)
