"""Vectorized edit distance computation over batches of string pairs."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MAX_BAND = 31

_STRIDE = 64
_PAIRS_PER_BATCH = 1 << 14


class BandedDistance:
    """Levenshtein distances up to ``band`` between strings in ``codes``, delimited by ``offsets``.

    The diagonals within ``band`` of the main one are packed into one machine word, as in Hyyrö,
    "A bit-vector algorithm for computing Levenshtein and Damerau edit distances" (2003).
    """

    def __init__(self, codes: np.ndarray, offsets: np.ndarray, band: int):
        self._codes = np.pad(codes, _STRIDE)
        self._starts = offsets[:-1] + _STRIDE
        self._sizes = np.diff(offsets)
        self._band = band

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the edit distance for each pair of strings, capped at ``band + 1``."""
        swap = self._sizes[left] < self._sizes[right]
        longer = np.where(swap, right, left)
        shorter = np.where(swap, left, right)
        distances = self._sizes[longer] - self._sizes[shorter]
        candidates = np.flatnonzero(distances <= self._band)
        for start in range(0, len(candidates), _PAIRS_PER_BATCH):
            batch = candidates[start : start + _PAIRS_PER_BATCH]
            distances[batch] = self._distances(longer[batch], shorter[batch])
        return np.minimum(distances, self._band + 1)

    def _distances(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        row_starts = self._starts[longer]
        col_starts = self._starts[shorter]
        num_steps = self._sizes[shorter]
        scores = self._sizes[longer] - num_steps
        prefix_len = _common_prefix_length(
            self._codes, row_starts, col_starts, num_steps
        )
        row_starts = row_starts + prefix_len
        col_starts = col_starts + prefix_len
        num_steps = num_steps - prefix_len
        reverse_starts = len(self._codes) - (row_starts + num_steps + scores), len(
            self._codes
        ) - (col_starts + num_steps)
        num_steps = num_steps - _common_prefix_length(
            self._codes[::-1], *reverse_starts, num_steps
        )

        band_rows = sliding_window_view(self._codes, 2 * self._band + 1)
        bit_masks = np.uint64(1) << np.arange(2 * self._band + 1, dtype=np.uint64)
        final_diagonal = bit_masks[self._band + scores]
        active = np.flatnonzero(num_steps)
        vert_neg = np.full(len(active), (1 << self._band) - 1, np.uint64)
        vert_pos, step = ~vert_neg, 0
        while len(active):
            col_codes = self._codes[col_starts[active] + step, None]
            match_mask = (
                band_rows[row_starts[active] + (step - self._band)] == col_codes
            ) @ bit_masks
            diag_zero = (
                (((match_mask & vert_pos) + vert_pos) ^ vert_pos)
                | match_mask
                | vert_neg
            )
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = diag_zero & vert_pos
            diag_shifted = diag_zero >> 1
            vert_pos = horiz_neg | ~(diag_shifted | horiz_pos)
            vert_neg = diag_shifted & horiz_pos
            scores[active] += (diag_zero & final_diagonal[active]) == 0
            step += 1
            # Scores never decrease along a diagonal, so pairs that exceed the band can exit early.
            still_active = (num_steps[active] > step) & (scores[active] <= self._band)
            active = active[still_active]
            vert_pos = vert_pos[still_active]
            vert_neg = vert_neg[still_active]
        return scores


def best_alignments(
    patterns: np.ndarray, pattern_lengths: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edit distance, start and end of each pattern's best match in its row of ``texts``.

    Pattern ``i`` is the first ``pattern_lengths[i]`` symbols of its row. Ties are broken by the
    earliest start, then the earliest end.
    """
    dtype = np.int32 if max(texts.shape[1], patterns.shape[1]) < 1 << 14 else np.int64
    positions = np.arange(texts.shape[1] + 1, dtype=dtype)
    # Each DP cell packs two values: edits * edit_cost + the alignment's start position.
    edit_cost = dtype(len(positions))
    dp_row = np.tile(positions, (len(texts), 1))
    for i in range(pattern_lengths.max(initial=0)):
        substitution_costs = (
            dp_row[:, :-1] + (texts != patterns[:, i, None]) * edit_cost
        )
        next_row = dp_row + edit_cost
        np.minimum(next_row[:, 1:], substitution_costs, out=next_row[:, 1:])
        next_row = (
            np.minimum.accumulate(next_row - positions * edit_cost, axis=1)
            + positions * edit_cost
        )
        dp_row = np.where((i < pattern_lengths)[:, None], next_row, dp_row)
    edits, starts = np.divmod(dp_row.min(axis=1), edit_cost)
    return edits, starts, dp_row.argmin(axis=1)


def _common_prefix_length(
    codes: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
):
    """Return the common prefix lengths at offsets ``left`` and ``right``, up to ``max_lengths``."""
    windows = sliding_window_view(codes, _STRIDE)
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(max_lengths)
    while len(active):
        mismatches = (
            windows[left[active] + lengths[active]]
            != windows[right[active] + lengths[active]]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), _STRIDE)
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
