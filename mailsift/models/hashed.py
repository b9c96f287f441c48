"""The hashed model: multinomial naive Bayes with feature hashing.

Its size is set by the number of buckets, not by the data. Fitting collects one row per
bucket, and scoring is a column expression, so it needs no shuffle and works on streams.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.errors import InputError, OutputExistsError, TrainingDataError
from mailsift.functions.arrays import sum_weights_at
from mailsift.functions.hashing import HASH_FUNCTIONS, hash_bucket
from mailsift.functions.text import split_at_spaces, split_keeping_empty
from mailsift.functions.verdicts import encode_label, verdict_from_margin, margin
from mailsift.labels import CLASSES, HAM, SPAM
from mailsift.models.storage import open_model
from mailsift.operators.counting import count_terms, class_count_aggregates
from mailsift.operators.records import extract_first_cleaned_subjects
from mailsift.sources.snapshots import Snapshot
from mailsift.sources.tables import create_small_df

KIND = "hashed"
DEFAULT_BUCKETS = 100
DEFAULT_TRAIN_SHARE = 0.6

# The parameters are held on the driver and embedded in the query plan; this limits the plan size.
MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class HashedFeatures:
    """Feature hashing settings for cleaned subjects, saved with every model.

    With ``compat``, training hashes the whole subject as one term while classifying hashes its
    words, as the legacy filter did. The two then match only through hash collisions.

    ``hashing`` is "jvm", the legacy filter's string hash, or "murmur3", which gives the buckets of
    Spark ML's ``HashingTF``.
    """

    buckets: int = DEFAULT_BUCKETS
    compat: bool = False
    hashing: str = "jvm"

    def __post_init__(self) -> None:
        if not 1 <= self.buckets <= MAX_BUCKETS:
            raise InputError(
                f"buckets must lie between 1 and {MAX_BUCKETS}, not {self.buckets}"
            )
        if self.hashing not in HASH_FUNCTIONS:
            raise InputError(
                f"hashing must be one of {list(HASH_FUNCTIONS)}, not {self.hashing!r}"
            )

    def bucket(self, text: Column | str) -> Column:
        """Return the hash bucket of a non-null string."""
        return hash_bucket(text, self.buckets, self.hashing)

    def for_training(self, subject: Column | str) -> Column:
        """Return a subject's buckets for training and evaluation, one per term occurrence."""
        return (
            F.array(self.bucket(subject))
            if self.compat
            else self.for_classifying(subject)
        )

    def for_classifying(self, subject: Column | str) -> Column:
        """Return a subject's buckets for inference, one per word occurrence."""
        words = (
            split_keeping_empty(subject) if self.compat else split_at_spaces(subject)
        )
        return F.transform(words, self.bucket)

    def vectorize(self, subjects: DataFrame) -> DataFrame:
        """Convert subjects to Spark ML input: a numeric ``label`` and sparse ``features``."""
        vectorizer = CountVectorizerModel.from_vocabulary(
            [str(bucket) for bucket in range(self.buckets)], "_buckets", "features"
        )
        bucket_strings = self.for_training("subject").cast("array<string>")
        points = subjects.withColumns(
            {"_buckets": bucket_strings, "label": encode_label("label")}
        )
        return vectorizer.transform(points).drop("_buckets")


@dataclass(frozen=True)
class HashedModel:
    """A naive Bayes model holding each class's subject count and per-bucket word counts."""

    features: HashedFeatures
    subjects: dict[str, int]
    occurrences: dict[str, list[int]]
    smoothing: float = 1.0

    @classmethod
    def fit(
        cls,
        subjects: DataFrame,
        features: HashedFeatures = HashedFeatures(),
        smoothing: float = 1.0,
    ) -> HashedModel:
        """Fit on rows with a cleaned ``subject`` and a ``label``."""
        terms = F.array("subject") if features.compat else split_at_spaces("subject")
        counts = count_terms(
            subjects.select("label", terms.alias("tokens")), count_records=True
        )
        # Hashing is slow compared with counting, so each distinct term is hashed only once.
        bucket = F.when(F.isnotnull("term"), features.bucket("term")).alias("term")
        return cls.from_counts(
            counts.groupBy(bucket).agg(*class_count_aggregates()), features, smoothing
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, features: HashedFeatures, smoothing: float = 1.0
    ) -> HashedModel:
        """Collect bucket counts into a model: at most one row per bucket, plus record totals."""
        if smoothing <= 0:
            raise InputError("the smoothing must be above 0")
        subject_counts = dict.fromkeys(CLASSES, 0)
        occurrences = {label: [0] * features.buckets for label in CLASSES}
        for bucket, spam_count, ham_count in counts.select(
            "term", "spam_count", "ham_count"
        ).collect():
            if bucket is None:
                subject_counts = {SPAM: spam_count, HAM: ham_count}
            else:
                occurrences[SPAM][bucket], occurrences[HAM][bucket] = (
                    spam_count,
                    ham_count,
                )
        require_both_classes(subject_counts)
        return cls(features, subject_counts, occurrences, smoothing)

    def log_prior(self, label: str) -> float:
        """Return a class's smoothed log prior, based on the subject counts."""
        smoothed_total = sum(self.subjects.values()) + len(CLASSES) * self.smoothing
        return math.log((self.subjects[label] + self.smoothing) / smoothed_total)

    def log_weights(self, label: str) -> list[float]:
        """Return a class's smoothed log likelihood for each bucket."""
        smoothed = np.array(self.occurrences[label]) + self.smoothing
        return np.log(smoothed / smoothed.sum()).tolist()

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters, one row per class and bucket."""
        rows = (
            (label, bucket, self.log_prior(label), weight)
            for label in CLASSES
            for bucket, weight in enumerate(self.log_weights(label))
        )
        schema = "label string, bucket int, log_prior double, log_weight double"
        return create_small_df(spark, rows, schema)

    def score(self, subjects: DataFrame, as_trained: bool = False) -> DataFrame:
        """Add ``log_spam, log_ham, verdict, prediction``; all null where ``subject`` is null.

        ``as_trained`` uses the training-time features, as required for evaluation.
        """
        featurize = (
            self.features.for_training if as_trained else self.features.for_classifying
        )
        scores = {
            f"log_{label}": sum_weights_at(
                "_buckets", self.log_weights(label), self.log_prior(label)
            )
            for label in CLASSES
        }
        return (
            subjects.withColumn("_buckets", featurize("subject"))
            .withColumns(scores)
            .withColumn("verdict", verdict_from_margin(margin()))
            .withColumn("prediction", encode_label("verdict"))
            .drop("_buckets")
        )

    def classify(self, mail: DataFrame) -> DataFrame:
        """Classify each distinct message, replacing ``raw`` with subject, scores and verdict."""
        return self.score(extract_first_cleaned_subjects(mail, self.features.compat))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model with its feature settings. Fails if a model exists at ``path``."""
        create_model_draft(spark, path).with_info(kind=KIND, **asdict(self)).publish()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HashedModel:
        """Load a saved model."""
        with open_model(spark, path, KIND) as snapshot:
            info = snapshot.info
            features = HashedFeatures(**info["features"])
            return cls(
                features, info["subjects"], info["occurrences"], info["smoothing"]
            )


def create_model_draft(spark: SparkSession, path: str) -> Snapshot:
    """Create a draft snapshot for a new model. Fails if a model exists at ``path``."""
    draft = Snapshot.blank(spark, path)
    if draft.version:
        raise OutputExistsError(
            f"there already is a model at {path}; choose a new path"
        )
    return draft


def require_both_classes(subject_counts: dict[str, int]) -> None:
    """Raise ``TrainingDataError`` unless both classes have training subjects."""
    if not all(subject_counts.get(label) for label in CLASSES):
        raise TrainingDataError(
            "a hashed model needs training subjects of both classes, but there are "
            f"{subject_counts.get(SPAM, 0)} in spam and {subject_counts.get(HAM, 0)} in ham"
        )
