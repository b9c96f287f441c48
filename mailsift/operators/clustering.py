"""Spherical k-means on weighted sparse points, deterministic regardless of partitioning.

Spark ML samples its initial centroids per partition, so its clusters depend on the data layout.
This implementation uses hash-based sampling and sums centroids in fixed-point integers. Only the
centroids, whose size is bounded by the parameters, are collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.hashing import seeded_uniform
from mailsift.shipping import ship_package

logger = logging.getLogger(__name__)

# Cluster ID assigned to points with no features.
UNCLUSTERED = -1

_EXTRA_CANDIDATES = 600
_FIXED_POINT_SCALE = 1 << 20


@dataclass(frozen=True)
class ClusteringResult:
    """Points with their ``cluster`` assignment, plus the iteration count and convergence status."""

    points: DataFrame
    passes: int
    converged: bool


def spherical_k_means(
    points: DataFrame,
    weight_col: str,
    k: int,
    num_features: int,
    seed: int,
    max_iterations: int,
    tolerance: float = 1e-3,
) -> ClusteringResult:
    """Cluster materialized points whose ``features`` are (index, value) arrays of positive values.

    Each iteration scans all points. The algorithm converges when the relative improvement in the
    total cosine similarity between points and their centroids is at most ``tolerance``.
    """
    sc = points.sparkSession.sparkContext
    ship_package(points.sparkSession)
    non_empty = points.select("features", F.col(weight_col).alias("weight")).filter(
        "size(features) > 0"
    )
    centroids = _init_centroids(non_empty, k, num_features, seed)
    iterations = 0
    total_similarity = 0.0
    converged = not len(centroids)
    while iterations < max_iterations and not converged:
        sums = _sum_by_cluster(non_empty, centroids)
        norms = np.linalg.norm(sums, axis=1)
        centroids = (sums[norms > 0] / norms[norms > 0, None]).astype(np.float32)
        converged = bool(norms.sum() <= total_similarity * (1 + tolerance))
        iterations = iterations + 1
        total_similarity = norms.sum()
    if not converged:
        logger.warning("the clusters were still moving after %d passes", iterations)
    centroids_bc = sc.broadcast(centroids)

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cluster",
                _SparsePointBatch(batch["features"]).nearest(centroids_bc.value),
            )

    schema = points.withColumn("cluster", F.lit(None).cast("int")).schema
    return ClusteringResult(
        points.mapInArrow(assign_clusters, schema), iterations, converged
    )


class _SparsePointBatch:
    """A batch of L2-normalized sparse points, stored as flat arrays in coordinate (COO) format."""

    def __init__(self, features: pa.ListArray):
        self.sizes = features.value_lengths().to_numpy()
        self.point = np.repeat(np.arange(len(features)), self.sizes)
        self.index, values = (
            field.to_numpy() for field in features.flatten().flatten()
        )
        self.value = values / np.sqrt(np.bincount(self.point, values**2))[self.point]

    def cosines(self, centroid: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.point, self.value * centroid[self.index], len(self.sizes)
        )

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        unclustered_scores = np.where(self.sizes, -1.0, 1.0)
        best_indices = np.argmax(
            [unclustered_scores, *map(self.cosines, centroids)], axis=0
        )
        return (best_indices + UNCLUSTERED).astype(np.int32)


def _init_centroids(
    points: DataFrame, k: int, num_features: int, seed: int
) -> np.ndarray:
    """Initialize up to ``k`` centroids by agglomerative clustering of a weighted sample.

    Single points make poor seeds, as a sparse point is far even from most points in its cluster.
    """
    sampling_key = -F.log1p(-seeded_uniform(seed, F.to_json("features"))) / F.col(
        "weight"
    )
    sample = points.orderBy(sampling_key).limit(k + _EXTRA_CANDIDATES).toArrow()
    candidates = _SparsePointBatch(sample["features"].combine_chunks())
    assignments = np.arange(sample.num_rows)

    def sum_cluster(cluster_id: int) -> np.ndarray:
        in_cluster = assignments[candidates.point] == cluster_id
        return np.bincount(
            candidates.index[in_cluster], candidates.value[in_cluster], num_features
        )

    dot_products = np.array(
        [candidates.cosines(sum_cluster(cluster_id)) for cluster_id in assignments]
    )

    def compute_merge_costs(cluster_id: int) -> np.ndarray:
        sq_norms = dot_products.diagonal()
        merged_norms = np.sqrt(
            sq_norms + sq_norms[cluster_id] + 2 * dot_products[cluster_id]
        )
        can_merge = (assignments == np.arange(len(assignments))) & (
            assignments != cluster_id
        )
        return np.where(
            can_merge,
            np.sqrt(sq_norms) + np.sqrt(sq_norms[cluster_id]) - merged_norms,
            np.inf,
        )

    costs = np.array([compute_merge_costs(cluster_id) for cluster_id in assignments])
    for _ in range(len(assignments) - k):
        target, source = np.unravel_index(costs.argmin(), costs.shape)
        assignments[assignments == source] = target
        dot_products[target] += dot_products[source]
        dot_products[:, target] += dot_products[:, source]
        costs[source] = costs[:, source] = np.inf
        costs[target] = costs[:, target] = compute_merge_costs(target)
    sums = np.array(
        [sum_cluster(cluster_id) for cluster_id in np.unique(assignments)]
    ).reshape(-1, num_features)
    return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)


def _sum_by_cluster(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the weighted sum of the points nearest to each centroid."""
    centroids_bc = points.sparkSession.sparkContext.broadcast(centroids)

    def compute_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _SparsePointBatch(batch["features"])
            cluster = vectors.nearest(centroids_bc.value)[vectors.point]
            contribution = np.rint(vectors.value * _FIXED_POINT_SCALE).astype(np.int64)
            contribution *= batch["weight"].to_numpy()[vectors.point]
            yield pa.record_batch(
                {"cluster": cluster, "index": vectors.index, "share": contribution}
            )

    contributions = points.mapInArrow(
        compute_contributions, "cluster int, index int, share bigint"
    )
    cluster, index, total = (
        contributions.groupBy("cluster", "index").sum("share").toArrow().columns
    )
    centroids_bc.destroy()
    sums = np.zeros(centroids.shape)
    sums[cluster.to_numpy(), index.to_numpy()] = total.to_numpy()
    return sums
