"""A vectorised forest of BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A node has at most one child for each Hamming distance, and that child's entire subtree is at
exactly that distance from the node. By the triangle inequality, a query at distance ``d`` from a
node only needs to follow the edges from ``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from mailsift.llm.arrays import sizes_to_run_ids, concat_ranges, find_run_offsets

BITS = 64

_EDGES_PER_NODE = BITS + 1
_VISITS_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class BKForest:
    """One BK-tree per distinct value of ``fingerprint & mask``.

    ``nodes`` lists the fingerprints in level order, roots first. Each non-root node has a key in
    ``edges``: its parent's index times 65, plus its distance to that parent. The keys are sorted,
    so the children within a distance range are contiguous.
    """

    mask: np.uint64
    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, mask: np.uint64) -> BKForest:
        """Index distinct fingerprints, building all trees one level at a time."""
        remaining = fingerprints
        branch_keys = fingerprints & mask
        levels = [fingerprints[:0]]
        edges = []
        num_nodes = 0
        while len(remaining):
            order = np.lexsort((remaining, branch_keys))
            remaining = remaining[order]
            branch_keys = branch_keys[order]
            offsets = find_run_offsets(branch_keys)
            levels.append(remaining[offsets[:-1]])
            edges.append(branch_keys[offsets[:-1]])
            parent = sizes_to_run_ids(np.diff(offsets))
            distance = np.bitwise_count(remaining ^ levels[-1][parent])
            branch_keys = (num_nodes + parent) * _EDGES_PER_NODE + distance
            remaining = remaining[distance > 0]
            branch_keys = branch_keys[distance > 0]
            num_nodes += len(levels[-1])
        return cls(
            mask, np.concatenate(levels), np.concatenate([np.zeros(0, int), *edges[1:]])
        )

    def visits(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query index, node index, distance) for all visited nodes.

        A query searches the tree matching its masked bits and visits every node within ``radius``.
        """
        num_roots = len(self.nodes) - len(self.edges)
        root_keys = self.nodes[:num_roots] & self.mask
        query_keys = queries & self.mask
        stack = [
            _find_in_ranges(np.arange(len(queries)), root_keys, query_keys, query_keys)
        ]
        while stack:
            query_ids, node_ids = stack.pop()
            if len(query_ids) > _VISITS_AT_ONCE:
                stack += zip(np.array_split(query_ids, 2), np.array_split(node_ids, 2))
            elif len(query_ids):
                distance = np.bitwise_count(
                    queries[query_ids] ^ self.nodes[node_ids]
                ).astype(np.int64)
                yield query_ids, node_ids, distance
                min_edge_keys, max_edge_keys = (
                    node_ids * _EDGES_PER_NODE + np.clip(distance + delta, 0, BITS)
                    for delta in (-radius, radius)
                )
                query_ids, edge_ids = _find_in_ranges(
                    query_ids, self.edges, min_edge_keys, max_edge_keys
                )
                stack.append((query_ids, num_roots + edge_ids))


def _find_in_ranges(
    query_ids: np.ndarray, sorted_keys: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each query with the index of every key in its inclusive range ``[lower, upper]``."""
    starts = np.searchsorted(sorted_keys, lower)
    counts = np.searchsorted(sorted_keys, upper, "right") - starts
    return np.repeat(query_ids, counts), concat_ranges(starts, counts)
