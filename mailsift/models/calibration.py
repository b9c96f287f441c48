"""Calibrate word model margins to spam probabilities by isotonic regression on labelled mail."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.errors import ModelError
from mailsift.functions.arrays import double_array
from mailsift.models import word
from mailsift.models.storage import open_model
from mailsift.operators.metrics import margin_histogram


@dataclass(frozen=True)
class Calibration:
    """An increasing step function; ``margins`` holds the lower bound for each probability."""

    margins: list[float]
    probabilities: list[float]

    @classmethod
    def fit(cls, labeled_margins: DataFrame) -> Calibration:
        """Fit on rows with a rounded ``margin`` and the ``label`` ham or spam.

        Equal margins are aggregated first, and Spark ML pools each range of margins in parallel.
        Only the pooled steps are collected; n points produce at most about n^(2/3) of them.
        """
        points = margin_histogram(labeled_margins).selectExpr(
            "double(margin) AS features",
            "spam / messages AS label",
            "double(messages) AS weight",
        )
        fitted = IsotonicRegression(weightCol="weight").fit(points)
        lower_bounds: dict[float, float] = {}
        for boundary, probability in zip(
            fitted.boundaries.tolist(), fitted.predictions.tolist()
        ):
            lower_bounds.setdefault(probability, boundary)
        return cls(list(lower_bounds.values()), list(lower_bounds))

    def apply(self, scored: DataFrame) -> DataFrame:
        """Add ``spam_probability``. A margin below the first step gets that step's value."""
        if not self.margins:
            return scored.withColumn("spam_probability", F.lit(None).cast("double"))
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.margins, math.inf],
            inputCol="margin",
            outputCol="_step",
        )
        step_values = double_array([self.probabilities[0], *self.probabilities])
        probability = F.get(step_values, F.col("_step").cast("int"))
        return (
            bucketizer.transform(scored)
            .withColumn("spam_probability", probability)
            .drop("_step")
        )

    def save(self, spark: SparkSession, model_path: str) -> None:
        """Add the calibration to the saved word model. Any change to that model discards it."""
        with open_model(spark, model_path, word.KIND) as snapshot:
            snapshot.with_info(calibration=asdict(self)).publish()

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> Calibration:
        """Load the calibration saved with a word model."""
        with open_model(spark, model_path, word.KIND) as snapshot:
            if not snapshot.info.get("calibration"):
                raise ModelError(f"the model at {model_path} has not been calibrated")
            return cls(**snapshot.info["calibration"])
