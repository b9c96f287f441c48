"""Sketches of weighted sets, a few hundred bytes each, that prune nearly all dissimilar pairs.

A sketch has two parts. The first stores four bits of each MinHash sample, and prunes pairs that
differ in too many samples. The second sums the weights, with random signs, into a few *bins*.
Weight common to two sets cancels out, so the distance between their bins is a lower bound on the
distance between the sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.llm.arrays import (
    flatten_list_column,
    build_list_column,
    mix64,
    sizes_to_run_ids,
)

# Maximum probability that the MinHash samples prune a similar pair. The bins never prune one.
FALSE_NEGATIVE_RATE = 1e-6
# Quantization step for the weights in the bins.
WEIGHT_STEP = 1 << 10

_BINS = 256
_SAMPLE_BITS = 4
_PREFILTER_FALSE_NEGATIVE_RATE = 0.01
_PAIRS_PER_BATCH = 1 << 12


@dataclass(frozen=True)
class Sketches:
    """Sketches for a batch of weighted sets.

    ``planes[b, w, i]`` packs bit ``b`` of 64 samples of set ``i``. ``totals`` holds each set's total
    weight, and ``shared`` holds its weight in keys that also appear in another set.
    """

    planes: np.ndarray
    bins: np.ndarray
    totals: np.ndarray
    shared: np.ndarray

    @classmethod
    def read(cls, column: pa.Array | pa.ChunkedArray) -> Sketches:
        """Deserialize sketches from a non-empty column produced by ``Sketches.column``."""
        words = flatten_list_column(column)[0].reshape(len(column), -1)
        planes, bins, weights = np.split(words, [-_BINS // 8 - 2, -2], axis=1)
        planes = planes.T.copy().view(np.uint64).reshape(_SAMPLE_BITS, -1, len(column))
        return cls(planes, bins.copy().view(np.int8), *weights.T)

    def column(self) -> pa.Array:
        """Serialize each sketch as a list of 64-bit words.

        The first word holds one bit from each of up to 64 samples.
        """
        planes = np.concatenate(self.planes).view(np.int64)
        words = np.column_stack(
            [planes.T, self.bins.view(np.int64), self.totals, self.shared]
        )
        return build_list_column(
            words.ravel(), words.shape[1] * np.arange(len(words) + 1)
        )

    def greatest_similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on weighted Jaccard similarity for each pair of distinct sets."""
        bin_distances = np.empty(len(left), np.int64)
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            chunk = slice(start, start + _PAIRS_PER_BATCH)
            bin_diffs = self.bins.take(left[chunk], axis=0) - self.bins.take(
                right[chunk], axis=0
            )
            bin_distances[chunk] = (
                np.abs(bin_diffs).view(np.uint8).sum(axis=1, dtype=np.uint16)
            )
        left_shared = self.shared[left]
        right_shared = self.shared[right]
        overlap = np.minimum(
            np.minimum(left_shared, right_shared),
            (left_shared + right_shared - WEIGHT_STEP * bin_distances) // 2,
        )
        return overlap / (self.totals[left] + self.totals[right] - overlap)


@dataclass(frozen=True)
class Tolerance:
    """Pruning limits for sketches, given the number of ``samples`` and a similarity ``threshold``."""

    samples: int
    threshold: float

    @property
    def most_differences(self) -> int:
        """The maximum number of samples in which a pair may differ without being pruned."""
        return _binomial_upper_quantile(
            self.samples,
            (1 - self.threshold) * (1 - 0.5**_SAMPLE_BITS),
            FALSE_NEGATIVE_RATE,
        )

    def at_a_glance(self, left: Column, right: Column) -> Column:
        """Prefilter on the Hamming distance of two sketches' first words (1% false negatives)."""
        max_distance = _binomial_upper_quantile(
            min(self.samples, 64),
            (1 - self.threshold) / 2,
            _PREFILTER_FALSE_NEGATIVE_RATE,
        )
        return F.bit_count(left.bitwiseXOR(right)) <= max_distance

    def slack(
        self, sketches: Sketches, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return how many more samples may differ for each pair; negative if the pair is pruned."""
        slack = np.empty(len(left), np.int64)
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            chunk = slice(start, start + _PAIRS_PER_BATCH)
            slack[chunk] = count_differing_samples(
                *(sketches.planes.take(side[chunk], -1) for side in (left, right))
            )
        slack = self.most_differences - slack
        candidates = np.flatnonzero(slack >= 0)
        slack[
            candidates[
                sketches.greatest_similarity(left[candidates], right[candidates])
                < self.threshold
            ]
        ] = -1
        return slack


def to_bit_planes(samples: np.ndarray) -> np.ndarray:
    """Build ``Sketches.planes`` from one row of 64-bit samples per set."""
    high_bits = (samples >> (64 - _SAMPLE_BITS)).astype(np.uint8)
    high_bits = np.pad(high_bits, ((0, 0), (0, -samples.shape[1] % 64)))
    packed = (np.packbits(high_bits >> bit & 1, axis=1) for bit in range(_SAMPLE_BITS))
    return np.stack([plane.view(np.uint64).T for plane in packed])


def weight_bins(
    keys: np.ndarray, quantized_weights: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Build ``Sketches.bins`` for consecutive sets of the given ``sizes``.

    Between two sets, a key's ``quantized_weights`` must differ by at most its weight difference
    divided by ``WEIGHT_STEP``. Sums wrap around on overflow, which can only understate a difference.
    """
    hashes = mix64(keys).view(np.int64)
    bin_idx = sizes_to_run_ids(sizes) * _BINS + hashes % _BINS
    sums = np.bincount(
        bin_idx,
        np.where(hashes < 0, -quantized_weights, quantized_weights),
        len(sizes) * _BINS,
    )
    return sums.astype(np.int64).astype(np.int8).reshape(len(sizes), _BINS)


def count_differing_samples(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the samples that differ between two bit-plane arrays, broadcasting trailing axes."""
    return np.bitwise_count(np.bitwise_or.reduce(left ^ right)).sum(
        axis=0, dtype=np.int32
    )


@lru_cache(maxsize=4)
def _binomial_upper_quantile(trials: int, chance: float, risk: float) -> int:
    """Return the smallest ``k`` with ``P(X > k) <= risk`` for ``X ~ Binomial(trials, chance)``."""
    pmf = np.ones(1)
    for _ in range(trials):
        pmf = np.convolve(pmf, [1 - chance, chance])
    return int(np.searchsorted(np.cumsum(pmf), 1 - risk))
