"""Locality-sensitive hashing for edit distance: CGK embedding, then coordinate sampling.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current symbol, then advances or stays based on a random bit derived from the step
and symbol. Two walks misaligned by an edit drift randomly until they resynchronise, so a small
edit distance maps to a small Hamming distance.

A key samples a few coordinates of one embedding; each repetition has its own walk and its own
samples. Walks match in contiguous runs, so a key's coordinates come from a narrow window, and the
repetitions space their windows evenly across the embedding.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from mailsift.errors import InputError

# The key produced when all sampled symbols are identical. It is not selective enough to look up.
NO_KEY = 0

_DELETE, _REPLACE, _INSERT = range(3)
_TRIALS = 32
_TRIAL_REPETITIONS = 32
# Allows for sampling error in the trials and for sequences somewhat shorter than the hasher's size.
_SAFETY_FACTOR = 1.5
_MAX_REPETITIONS = 4096


def sampling_window_length(coordinates: int) -> int:
    """Return the length of the window from which a key's coordinates are sampled."""
    return coordinates * 3 // 2


@dataclass(frozen=True)
class EditHasher:
    """Random parameters for edit-distance LSH, with a row per step and a column per repetition.

    The walk advances when the product of a symbol and its ``coins`` entry has its top bit set.
    ``samples`` holds a random multiplier at each sampled coordinate and 0 elsewhere.
    """

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def random(
        cls, size: int, coordinates: int, repetitions: int, seed: list[int]
    ) -> EditHasher:
        """Create a hasher for sequences of ``size`` symbols, using walks of ``2 * size`` steps."""
        rng, steps = np.random.default_rng(seed), 2 * size
        window_length = min(sampling_window_length(coordinates), steps)
        starts = np.linspace(0, steps - window_length, repetitions).astype(int)
        positions = (
            starts
            + rng.random((window_length, repetitions)).argsort(axis=0)[:coordinates]
        )
        factors = rng.integers(
            2**64, size=positions.shape, dtype=np.uint64
        ) | np.uint64(1)
        # Zero-sum factors map identical symbols to ``NO_KEY``. Repetition 0 always produces a key.
        factors[0, 1:] -= factors[:, 1:].sum(axis=0)
        samples = np.zeros((steps, repetitions), np.uint64)
        samples[positions, np.arange(repetitions)] = factors
        coins = rng.integers(2**64, size=samples.shape, dtype=np.uint64) | np.uint64(1)
        return cls(coins, samples)

    @property
    def repetitions(self) -> int:
        """The number of keys per sequence."""
        return self.coins.shape[1]

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Compute one key per repetition for each row of well-mixed 64-bit symbols.

        Symbol 0 is padding, and a walk that reaches it stops advancing.
        """
        count, size = sequences.shape
        symbols = np.pad(sequences, ((0, 0), (0, 1))).ravel()
        positions = np.tile(np.arange(count) * (size + 1), (self.repetitions, 1))
        keys = np.zeros(positions.shape, np.uint64)
        first_active_by_step = np.logical_or.accumulate(self.samples[::-1] > 0)[
            ::-1
        ].argmax(axis=1)
        for coins, samples, first_active in zip(
            self.coins, self.samples, first_active_by_step
        ):
            emitted = symbols.take(positions[first_active:])
            sampled_reps = np.flatnonzero(samples)
            keys[sampled_reps] += (
                emitted[sampled_reps - first_active] * samples[sampled_reps, None]
            )
            emitted *= coins[first_active:, None]
            emitted >>= 63
            positions[first_active:] += emitted.view(np.int64)
        return keys.T


@lru_cache(maxsize=64)
def calibrated_hasher(
    size: int, edits: int, coordinates: int, recall: float, seed: int
) -> EditHasher:
    """Build a hasher with enough repetitions to reach ``recall`` on worst-case near-duplicates.

    The embedding's theoretical bounds are too loose for tuning, so simulation estimates how often
    one repetition matches an edited copy in any window starting within ``edits`` positions of it.
    The lowest rate is used, across evenly spaced deletions, replacements and insertions, and
    replacements clustered at the start.
    """
    if not edits:
        return EditHasher.random(size, coordinates, 1, [seed, size])
    rng = np.random.default_rng([seed, size, edits])
    hasher = EditHasher.random(size, coordinates, _TRIAL_REPETITIONS, [seed, size, 1])
    spaced = np.arange(1, edits + 1) * size // (edits + 1)
    clustered = np.arange(edits)
    patterns = [
        (spaced, _DELETE),
        (spaced, _REPLACE),
        (spaced, _INSERT),
        (clustered, _REPLACE),
    ]
    hit_rate = 0.5
    for positions, edit_type in patterns:
        originals = rng.integers(1, 2**64, (_TRIALS, size), np.uint64)
        texts = _simulate_padded_edits(originals, positions, edit_type, rng)
        windows = sliding_window_view(texts, size, axis=1)[:, : 2 * edits + 1]
        keys = hasher.keys(windows.reshape(-1, size)).reshape(
            _TRIALS, -1, hasher.repetitions
        )
        expected = hasher.keys(originals)
        hit_rate = min(
            hit_rate,
            ((keys == expected[:, None]).any(axis=1) & (expected != NO_KEY)).mean(),
        )
    repetitions = (
        _SAFETY_FACTOR * math.log1p(-recall) / math.log1p(-hit_rate)
        if hit_rate
        else math.inf
    )
    if repetitions > _MAX_REPETITIONS:
        raise InputError(
            f"a recall of {recall} is out of reach for {edits} edits in {size} words"
        )
    return EditHasher.random(size, coordinates, math.ceil(repetitions), [seed, size])


def _simulate_padded_edits(
    originals: np.ndarray,
    positions: np.ndarray,
    edit_type: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Apply ``edit_type`` at ``positions`` in each row, then pad both ends with random symbols."""
    (count, size), edits = originals.shape, len(positions)
    noise = rng.integers(1, 2**64, (count, 4 * edits), np.uint64)
    indices = list(range(size))
    for i, position in reversed(list(enumerate(positions))):
        indices[position : position + 1] = ([], [size + i], [size + i, position])[
            edit_type
        ]
    edited = np.hstack([originals, noise])[:, indices]
    return np.hstack([noise[:, edits : 2 * edits], edited, noise[:, 2 * edits :]])
