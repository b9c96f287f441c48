"""Cover trees and dual-tree maximum inner product search (MIPS).

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006), and Curtin and
Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from mailsift.llm.arrays import sizes_to_offsets, concat_ranges, find_run_offsets

NO_SCORE = np.iinfo(np.int64).min
# Scores are clamped to [-OVERFLOW, OVERFLOW].
OVERFLOW = 2**63 - 1
# Margin for floating-point error in the bounds, as a fraction of the maximum possible score.
ROUNDING_TOLERANCE = 1e-9

_SCALE_BASE = 1.3
_SCORES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class CoverTree:
    """A cover tree with points reordered so each node spans a contiguous range. Node 0 is the root.

    A node is centred on its first point, and ``radii`` holds the distance to its farthest point.
    Its children cover it at the next smaller scale, their centres are farther apart than that
    scale, and the first child shares its centre. ``rows`` holds the points' original indices.
    """

    points: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    child_bounds: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaf_size: int) -> CoverTree:
        """Build a tree from at least one point.

        Nodes with at most ``leaf_size`` points, or with only identical points, are not split.
        """
        coordinates = points.astype(float)
        rows = np.arange(len(points))
        node_ranges = [(0, len(points))]
        radii = []
        child_counts = []
        for start, size in node_ranges:
            members = coordinates[rows[start : start + size]]
            radii.append(
                math.sqrt(_squared_norms(members - members[0]).max())
                if size > 1
                else 0.0
            )
            children = (
                _greedy_cover(members, radii[-1])
                if size > leaf_size and radii[-1]
                else []
            )
            child_counts.append(len(children))
            if children:
                rows[start : start + size] = rows[start + np.concatenate(children)]
                sizes = [len(child) for child in children]
                node_ranges.extend(zip(start + sizes_to_offsets(sizes), sizes))
        starts, sizes = np.array(node_ranges).T
        return cls(
            points[rows],
            rows,
            starts,
            sizes,
            np.array(radii),
            1 + sizes_to_offsets(child_counts),
        )

    def child_counts(self, nodes: np.ndarray) -> np.ndarray:
        """Return the number of children of each node."""
        return self.child_bounds[nodes + 1] - self.child_bounds[nodes]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated child indices of the given nodes."""
        return concat_ranges(self.child_bounds[nodes], self.child_counts(nodes))

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices into ``points`` of all points in the given nodes."""
        return concat_ranges(self.starts[nodes], self.sizes[nodes])

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the centre of each node."""
        return self.points[self.starts[nodes]].astype(float)


class DualTreeSearch:
    """Exact top-``k`` inner product search for each query, with ties broken by lowest data row.

    Both trees are traversed together. A node pair is pruned when the upper bound from its centres
    and radii is below the lowest ``k``-th best score among the query node's points.
    ``excluded_rows`` gives one data row to exclude for each query, or -1 for none.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, excluded_rows: np.ndarray
    ):
        self._queries = queries
        self._data = data
        self._barred = excluded_rows[queries.rows]
        self._scores = np.full((len(queries.points), k), NO_SCORE)
        self._found = np.full(self._scores.shape, -1)
        max_sq_norms = (
            _squared_norms(tree.points.astype(float)).max() for tree in (queries, data)
        )
        self._greatest = math.sqrt(math.prod(max_sq_norms))
        self.pairs_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query row, data row and score of every result."""
        root = np.zeros(1, np.int64)
        stack = [(root, root)]
        while stack:
            query_nodes, data_nodes = stack.pop()
            query_nodes = self._no_wider(
                query_nodes, self._data.radii[data_nodes].max()
            )
            bounds = self._bounds(query_nodes, data_nodes)
            is_leaf = self._data.child_counts(data_nodes) == 0
            active = bounds[:, is_leaf] >= self._worst(query_nodes)[:, None]
            self._score(
                query_nodes[active.any(axis=1)], data_nodes[is_leaf][active.any(axis=0)]
            )
            active = bounds >= self._worst(query_nodes)[:, None]
            internal = np.flatnonzero(~is_leaf & active.any(axis=0))
            # Visit the node with the highest bound first. Its siblings stay unexpanded on the
            # stack so they can be pruned against the scores it produces.
            for index in internal[
                np.argsort(bounds[:, internal].max(axis=0, initial=-np.inf))
            ]:
                node = data_nodes[index : index + 1]
                next_nodes = self._data.children(node) if len(data_nodes) == 1 else node
                stack.append((query_nodes[active[:, index]], next_nodes))
        query_ids, index = np.nonzero(self._found >= 0)
        return (
            self._queries.rows[query_ids],
            self._found[query_ids, index],
            self._scores[query_ids, index],
        )

    def _no_wider(self, nodes: np.ndarray, radius: float) -> np.ndarray:
        tree = self._queries
        while (
            should_expand := (tree.radii[nodes] > radius)
            & (tree.child_counts(nodes) > 0)
        ).any():
            nodes = np.concatenate(
                [nodes[~should_expand], tree.children(nodes[should_expand])]
            )
        return nodes

    def _bounds(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        queries = self._queries.centres(query_nodes)
        data = self._data.centres(data_nodes)
        query_radii = self._queries.radii[query_nodes]
        data_radii = self._data.radii[data_nodes]
        bounds = queries @ data.T + ROUNDING_TOLERANCE * self._greatest
        bounds += np.outer(query_radii, np.sqrt(_squared_norms(data)) + data_radii)
        bounds += np.outer(np.sqrt(_squared_norms(queries)), data_radii)
        return bounds

    def _worst(self, query_nodes: np.ndarray) -> np.ndarray:
        kth_scores = self._scores[self._queries.members(query_nodes), -1]
        return np.minimum.reduceat(
            kth_scores, sizes_to_offsets(self._queries.sizes[query_nodes])[:-1]
        )

    def _score(self, query_nodes: np.ndarray, leaves: np.ndarray) -> None:
        query_ids = self._queries.members(query_nodes)
        data_ids = self._data.members(leaves)
        self.pairs_scored += len(query_ids) * len(data_ids)
        rows = self._data.rows[data_ids]
        data = self._data.points[data_ids]
        batch_size = max(_SCORES_PER_BATCH // max(len(data_ids), 1), 1)
        for start in range(0, len(query_ids), batch_size):
            batch = query_ids[start : start + batch_size]
            scores = self._products(self._queries.points[batch], data)
            scores[self._barred[batch, None] == rows] = NO_SCORE
            self._keep_best(batch, rows, scores)

    def _products(self, queries: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Compute inner products with the fastest exact type: float64, int64 or Python int."""
        if self._greatest < 2**62:
            dtype = float if self._greatest < 2**52 else np.int64
            return (queries.astype(dtype) @ data.astype(dtype, copy=False).T).astype(
                np.int64
            )
        float_points = [points.astype(float) for points in (queries, data)]
        needs_bigint = np.outer(*map(_squared_norms, float_points)) >= 2.0**104
        scores = np.where(needs_bigint, 0, float_points[0] @ float_points[1].T).astype(
            np.int64
        )
        for query, row in zip(*np.nonzero(needs_bigint)):
            score = sum(int(a) * int(b) for a, b in zip(queries[query], data[row]))
            scores[query, row] = max(min(score, OVERFLOW), -OVERFLOW)
        return scores

    def _keep_best(
        self, query_ids: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self._scores.shape[1]
        thresholds = self._scores[query_ids, -1]
        if len(rows) > k and (unfilled := thresholds == NO_SCORE).any():
            thresholds[unfilled] = np.partition(scores[unfilled], -k, axis=1)[:, -k]
        query_idx, data_idx = np.nonzero(
            scores >= np.maximum(thresholds, NO_SCORE + 1)[:, None]
        )
        merged_scores = np.concatenate(
            [self._scores[query_ids].ravel(), scores[query_idx, data_idx]]
        )
        merged_rows = np.concatenate([self._found[query_ids].ravel(), rows[data_idx]])
        query_idx = np.concatenate([np.repeat(np.arange(len(query_ids)), k), query_idx])
        order = np.lexsort((merged_rows, ~merged_scores, query_idx))
        top_k = order[find_run_offsets(query_idx[order])[:-1, None] + np.arange(k)]
        self._scores[query_ids], self._found[query_ids] = (
            merged_scores[top_k],
            merged_rows[top_k],
        )


def _greedy_cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily partition points into balls at the largest scale below ``radius``."""
    scale = _SCALE_BASE ** (math.ceil(math.log(radius, _SCALE_BASE) - 1e-6) - 1)
    points = points - points[0]
    indices = np.arange(len(points))
    half_thresholds = (_squared_norms(points) - scale**2 / 2) / 2
    balls = []
    while len(indices):
        # Test the first 64 uncovered points as candidate centres in one matrix multiplication.
        within_scale = (
            points[:64] @ points.T >= half_thresholds[:64, None] + half_thresholds
        )
        uncovered = np.ones(len(indices), bool)
        for centre, in_ball in enumerate(within_scale):
            if uncovered[centre]:
                balls.append(indices[in_ball & uncovered])
                uncovered &= ~in_ball
        indices = indices[uncovered]
        points = points[uncovered]
        half_thresholds = half_thresholds[uncovered]
    return balls


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
