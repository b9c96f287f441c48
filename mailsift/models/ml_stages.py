"""The hashed classifier as Spark ML stages, for pipelines that are saved and served as a unit."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from mailsift.functions import hashed_subjects
from mailsift.models.hashed import HashedFeatures, HashedModel
from mailsift.operators.records import extract_distinct_subjects


class _ClassifierParams(
    HasInputCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Params shared by both stages. ``inputCol`` holds messages, and ``labelCol`` ham or spam."""

    buckets = Param(
        Params._dummy(), "buckets", "number of hash buckets", TypeConverters.toInt
    )
    compat = Param(
        Params._dummy(), "compat", "follow the legacy rules", TypeConverters.toBoolean
    )
    hashing = Param(
        Params._dummy(), "hashing", "jvm or murmur3", TypeConverters.toString
    )
    smoothing = Param(
        Params._dummy(), "smoothing", "added to every bucket", TypeConverters.toFloat
    )

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._setDefault(
            inputCol="raw", labelCol="label", smoothing=1.0, **vars(HashedFeatures())
        )
        self._set(**kwargs)

    def features(self) -> HashedFeatures:
        """Return the feature hashing settings."""
        return HashedFeatures(*map(self.getOrDefault, ("buckets", "compat", "hashing")))


class SubjectClassifier(Estimator, _ClassifierParams):
    """Fits a hashed model to the distinct subjects of the rows that are labelled ham or spam."""

    def _fit(self, dataset: DataFrame) -> SubjectClassifierModel:
        features = self.features()
        mail = dataset.select(self.getLabelCol(), self.getInputCol()).toDF(
            "label", "raw"
        )
        subjects = extract_distinct_subjects(mail, features.compat)
        fitted = HashedModel.fit(subjects, features, self.getOrDefault("smoothing"))
        stage = SubjectClassifierModel(
            subjects=fitted.subjects, occurrences=fitted.occurrences
        )
        return self._copyValues(stage)


class SubjectClassifierModel(Model, _ClassifierParams):
    """Adds ``subject, log_spam, log_ham, verdict, prediction`` to batch or streaming input."""

    subjects = Param(
        Params._dummy(), "subjects", "the number of training subjects per class"
    )
    occurrences = Param(
        Params._dummy(), "occurrences", "the words per class and bucket"
    )

    def hashed_model(self) -> HashedModel:
        """Return the equivalent ``HashedModel`` for use outside a pipeline."""
        model_params = map(self.getOrDefault, ("subjects", "occurrences", "smoothing"))
        return HashedModel(self.features(), *model_params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        subject = hashed_subjects.extract_first_subject(
            self.getInputCol(), self.getOrDefault("compat")
        )
        return self.hashed_model().score(dataset.withColumn("subject", subject))
