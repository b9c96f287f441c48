"""Run-length encoded term distributions, compared per run instead of per term.

Most terms are rare, occurring at most twice in a source. When the vocabulary is sorted to group
terms with similar counts, a source's column has far fewer runs than terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from mailsift.llm.arrays import mix64, find_run_offsets, salt_from_seed

_BITS_PER_SOURCE = 2
_LEADING_SOURCES = 64 // _BITS_PER_SOURCE


@dataclass(frozen=True)
class RunLengthColumn:
    """A column of positive integers, stored as the value and end offset of each run."""

    values: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: np.ndarray) -> RunLengthColumn:
        """Run-length encode a column."""
        offsets = find_run_offsets(column)
        return cls(column[offsets[:-1]], offsets[1:])

    def divergences(self, other: RunLengthColumn) -> tuple[int, int]:
        """Return the sum of ``(p - q)**2 // q``, first with this column as ``p``, then as ``q``."""
        ends = np.sort(np.concatenate([self.ends, other.ends]), kind="stable")
        lengths = np.diff(ends, prepend=0)
        ends, lengths = ends[lengths > 0], lengths[lengths > 0]
        p, q = (
            column.values[np.searchsorted(column.ends, ends)]
            for column in (self, other)
        )
        squared_diffs = (p - q) ** 2
        return int(squared_diffs // q @ lengths), int(squared_diffs // p @ lengths)


def cluster_term_positions(
    term: np.ndarray, source: np.ndarray, count: np.ndarray
) -> np.ndarray:
    """Return each term's new position, given non-zero counts by zero-based term and source id.

    Terms are sorted by their count in each source, capped at 3, starting with the source that has
    the most distinct terms. Terms with the same counts in all sources end up adjacent.
    """
    num_terms = term.max(initial=-1) + 1
    rank = np.argsort(np.argsort(-np.bincount(source), kind="stable"))[source]
    is_leading = rank < _LEADING_SOURCES
    capped_count = np.minimum(count[is_leading], (1 << _BITS_PER_SOURCE) - 1).astype(
        np.uint64
    )
    shift = (_BITS_PER_SOURCE * (_LEADING_SOURCES - 1 - rank[is_leading])).astype(
        np.uint64
    )
    sort_key, count_hash = np.zeros((2, num_terms), np.uint64)
    np.add.at(sort_key, term[is_leading], capped_count << shift)
    np.add.at(
        count_hash,
        term,
        mix64(mix64(count) + source.astype(np.uint64) * salt_from_seed(0)),
    )
    positions = np.empty(num_terms, np.int64)
    positions[np.lexsort((count_hash, sort_key))] = np.arange(num_terms)
    return positions
