"""A quality classifier using regularised quadratic discriminant analysis on document statistics.

Each class is a Gaussian with its own covariance, which suits the task: high-quality text forms a
tight cluster, while low-quality text deviates in many directions. The covariances are shrunk
towards the pooled covariance and its diagonal (Friedman, "Regularized discriminant analysis",
1989), which keeps the fit stable with a small class or a constant feature.

Training is a single pass that extracts features only for labelled texts. Scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.llm.arrays import build_list_column, text_chunk_slices
from mailsift.llm.text_statistics import STATISTICS, compute_text_statistics
from mailsift.llm.texts import document_id, document_text
from mailsift.operators.lookup import Lookup
from mailsift.shipping import ship_package

THRESHOLD = 0.7

_NUM_FEATURES = len(STATISTICS)
_CHUNK_BYTES = 1 << 20
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """The distribution of one class, with a precomputed inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        """Build a Gaussian by factorising ``covariance``, which must be positive definite."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        mahalanobis = (((features - self.mean) @ self.inverse_factor.T) ** 2).sum(
            axis=1
        )
        return self.log_scale - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """One Gaussian per class seen in training: 1 is high quality, 0 is low quality."""

    classes: dict[int, Gaussian]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pooling: float = 0.1,
        shrinkage: float = 0.05,
    ) -> QualityModel:
        """Fit the model on the ``docs`` labelled 0 or 1 in ``labels`` (doc_id, quality).

        ``pooling`` shrinks each covariance towards the pooled covariance, and ``shrinkage`` towards
        its diagonal. Null ids and other label values are ignored. A document with several labels
        uses the lowest, and duplicate documents count once per occurrence.
        """
        if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
            raise InputError("pooling and shrinkage must lie between 0 and 1")
        moments = _class_moments(docs, labels)
        counts = {label: moment[0, 0] for label, moment in moments.items()}
        means = {
            label: moment[0, 1:] / counts[label] for label, moment in moments.items()
        }
        scatters = {
            label: moment[1:, 1:] - counts[label] * np.outer(means[label], means[label])
            for label, moment in moments.items()
        }
        total = sum(counts.values())
        classes = {}
        for label, scatter in scatters.items():
            pooled_cov = sum(scatters.values()) / total
            blended_cov = (1 - pooling) * scatter / counts[label] + pooling * pooled_cov
            diagonal = np.diag(shrinkage * np.diag(pooled_cov) + _MIN_VARIANCE)
            covariance = (1 - shrinkage) * blended_cov + diagonal
            classes[label] = Gaussian.of(
                means[label], covariance, counts[label] / total
            )
        return cls(classes)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of high quality, for every row.

        The score depends only on the full text, with null treated as empty. A model trained without
        low-quality examples always scores 1, and one trained only on them always scores 0.
        ``doc_id`` is passed through, other columns are ignored, and empty input gives empty output.
        """
        return docs.select(document_id(), self._score(docs).alias("score"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(self._score(docs) >= threshold)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of high quality for each row of ``features``."""
        if len(self.classes) < 2:
            return np.full(len(features), float(0 not in self.classes))
        log_p_low, log_p_high = (
            self.classes[label].log_density(features) for label in (0, 1)
        )
        return np.exp(-np.logaddexp(0, log_p_low - log_p_high))

    def _score(self, docs: DataFrame) -> Column:
        ship_package(docs.sparkSession)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_extract_features(texts)))

        return quality_score(document_text())


def _class_moments(docs: DataFrame, labels: DataFrame) -> dict[int, np.ndarray]:
    """Sum the outer product of each (1, features) vector with itself, per class."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def build_feature_vectors(texts: pa.Array) -> pa.Array:
        vectors = np.insert(_extract_features(texts), 0, 1, axis=1)
        return build_list_column(
            vectors.ravel(), vectors.shape[1] * np.arange(len(texts) + 1)
        )

    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy(document_id())
        .agg(F.min("quality").cast("int").alias("quality"))
    )
    # Aggregate in the JVM: a second Python operator in the task would need a second worker.
    index_pairs = map(sorted, product(range(_NUM_FEATURES + 1), repeat=2))
    sum_exprs = ", ".join(
        f"sum(point[{row}] * point[{column}])" for row, column in index_pairs
    )
    sums = (
        Lookup.measured(doc_labels, "doc_id")
        .matching(docs.select(document_id(), "text"))
        .select("quality", build_feature_vectors(document_text()).alias("point"))
        .groupBy("quality")
        .agg(F.expr(f"array({sum_exprs})"))
    )
    return {
        label: np.reshape(moment, (_NUM_FEATURES + 1, -1))
        for label, moment in sums.collect()
    }


def _extract_features(texts: pa.Array) -> np.ndarray:
    chunks = [
        compute_text_statistics(texts[rows])
        for rows in text_chunk_slices(texts, _CHUNK_BYTES)
    ]
    return np.concatenate([np.zeros((0, _NUM_FEATURES)), *chunks])
