"""Logistic regression on the hashed features, which gives probabilities rather than scores."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.arrays import sum_weights_at
from mailsift.functions.verdicts import sigmoid, spam_if
from mailsift.models.hashed import (
    HashedFeatures,
    require_both_classes,
    create_model_draft,
)
from mailsift.models.storage import open_model
from mailsift.operators.records import extract_first_cleaned_subjects
from mailsift.sources.scratch import stage

KIND = "logistic"
DEFAULT_PENALTY = 0.005


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with one weight per hash bucket and an intercept."""

    features: HashedFeatures
    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        subjects: DataFrame,
        features: HashedFeatures = HashedFeatures(),
        penalty: float = DEFAULT_PENALTY,
    ) -> LogisticModel:
        """Minimize the mean logistic loss plus ``penalty`` times the sum of squared weights."""
        subjects = stage(subjects, "subjects")
        require_both_classes(dict(subjects.groupBy("label").count().collect()))
        # Double the penalty because Spark ML penalizes half the squared L2 norm.
        estimator = LogisticRegression(
            regParam=2 * penalty, standardization=False, maxIter=300
        )
        fitted = estimator.fit(features.vectorize(subjects))
        return cls(features, fitted.coefficients.toArray().tolist(), fitted.intercept)

    def classify(self, mail: DataFrame) -> DataFrame:
        """Return one row per distinct message, with subject, ``spam_probability`` and verdict."""
        log_odds = sum_weights_at(
            self.features.for_classifying("subject"), self.weights, self.intercept
        )
        return (
            extract_first_cleaned_subjects(mail, self.features.compat)
            .withColumn("spam_probability", sigmoid(log_odds))
            .withColumn("verdict", spam_if(F.col("spam_probability") > 0.5))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model with its feature settings. Fails if a model exists at ``path``."""
        create_model_draft(spark, path).with_info(kind=KIND, **asdict(self)).publish()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load a saved model."""
        with open_model(spark, path, KIND) as snapshot:
            info = snapshot.info
            return cls(
                HashedFeatures(**info["features"]), info["weights"], info["intercept"]
            )
