"""Spark ML pipeline stages for the word classifier.

The vocabulary is unbounded, so unlike the hashed model's counts it cannot be stored in a Param. A
fitted stage keeps its terms in a table and saves them as a regular model directory with its params.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.functions import word_subjects
from mailsift.models.word import WordModel
from mailsift.operators.lookup import Lookup
from mailsift.operators.records import build_training_records, build_incoming_records
from mailsift.sources.scratch import stage

MODEL_FOLDER = "model"

_DIGEST_COLUMN = "_subject_digest"


class _ClassifierParams(HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Params shared by the estimator and the model. ``inputCol`` is the raw message column."""

    termBuckets = Param(
        Params._dummy(),
        "termBuckets",
        "hash buckets of the saved terms",
        TypeConverters.toInt,
    )

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._setDefault(inputCol="raw", termBuckets=0)
        self._set(**kwargs)


class WordClassifier(Estimator, _ClassifierParams, HasLabelCol):
    """Estimator that fits a word model on all subjects of the rows labelled ham or spam."""

    compat = Param(
        Params._dummy(), "compat", "follow the legacy rules", TypeConverters.toBoolean
    )
    smoothing = Param(
        Params._dummy(), "smoothing", "added to every count", TypeConverters.toFloat
    )

    def __init__(self, **kwargs: Any):
        super().__init__(**kwargs)
        self._setDefault(compat=False, smoothing=1.0)

    def _fit(self, dataset: DataFrame) -> WordClassifierModel:
        compat, smoothing = map(self.getOrDefault, ("compat", "smoothing"))
        if not smoothing > 0 or (compat and smoothing != 1):
            raise InputError("the smoothing must be positive, and 1 for a compat model")
        mail = dataset.select(self.getLabelCol(), self.getInputCol()).toDF(
            "label", "raw"
        )
        model = WordModel.fit(build_training_records(mail, compat), compat)
        return self._copyValues(
            WordClassifierModel(replace(model, smoothing=smoothing))
        )


class WordClassifierModel(Model, _ClassifierParams):
    """Fitted model that adds ``subject``, two score columns and ``verdict`` to each row.

    Accepts any ``word_model``, including one loaded from a text file. Rows need no ID and may be
    duplicated: ``transform`` eagerly scores each distinct subject once and joins the results back.
    Rows without a subject get nulls, and existing columns with the output names are overwritten.
    """

    def __init__(self, word_model: WordModel | None = None, **kwargs: Any):
        super().__init__(**kwargs)
        self.word_model = word_model

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params and the terms table."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with ``write``."""
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if dataset.isStreaming:
            raise InputError("apply a word classifier to a stream inside foreachBatch")
        model = self.word_model
        extract_subject = (
            word_subjects.compat_first_subject
            if model.compat
            else word_subjects.first_subject
        )
        # The key is copied to every token row, so use a digest instead of a possibly long subject.
        digest = F.unhex(F.sha2("subject", 256))
        df = dataset.withColumn("subject", extract_subject(self.getInputCol()))
        subjects = (
            df.select("subject").dropna().distinct().withColumn(_DIGEST_COLUMN, digest)
        )
        scored = model.score(
            build_incoming_records(subjects, model.compat).drop("subject"),
            [_DIGEST_COLUMN],
        )
        output_columns = (*model.score_columns, "verdict")
        scores = Lookup.measured(
            stage(scored.select(_DIGEST_COLUMN, *output_columns), "scores"),
            _DIGEST_COLUMN,
        )
        return scores.attach(
            df.drop(*output_columns).withColumn(_DIGEST_COLUMN, digest)
        ).drop(_DIGEST_COLUMN)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        # Save the params first, because their writer fails if the path already exists.
        super().saveImpl(path)
        buckets = self.instance.getOrDefault("termBuckets")
        self.instance.word_model.save(f"{path}/{MODEL_FOLDER}", buckets)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> WordClassifierModel:
        instance = super().load(path)
        instance.word_model = WordModel.load(
            self.sparkSession, f"{path}/{MODEL_FOLDER}"
        )
        return instance
