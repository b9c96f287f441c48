"""NumPy and Arrow helpers for working on a batch of texts or lists as one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_FACTORS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_FACTORS[1]
    mixed ^= mixed >> 31
    return mixed


def salt_from_seed(seed: int) -> np.uint64:
    """Derive a deterministic, pseudorandom odd salt from ``seed``."""
    return mix64(np.array([(seed + 1) * GOLDEN_GAMMA % 2**64], np.uint64))[
        0
    ] | np.uint64(1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers, returning 0 for an empty run."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``, or of one oversized element."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_chunk_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 1 << 14
) -> Iterator[slice]:
    """Split ``texts`` into slices to bound the memory used by a task's working arrays."""
    sizes = pc.binary_length(texts).to_numpy()
    return chunk_slices(np.maximum(sizes, max_bytes // max_rows), max_bytes)


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as one contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column that has no nulls."""
    values = whole(column).cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and offsets. Inverse of ``flatten_binary_column``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list offsets of a numeric list column that has no nulls."""
    lists = whole(column)
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def build_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from values and offsets. Inverse of ``flatten_list_column``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class RollingHash:
    """Polynomial rolling hash that hashes any window of a sequence in constant time."""

    def __init__(self, values: np.ndarray, seed: int = 0):
        powers, self._inverse_powers = _powers(
            seed, 1 << max(len(values).bit_length(), 16)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, powers[: len(values)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return the hash of each window ``[start, start + size)``."""
        return mix64(
            (self._sums[starts + sizes] - self._sums[starts])
            * self._inverse_powers[starts]
        )


@lru_cache(maxsize=2)
def _powers(seed: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    base = int(salt_from_seed(seed))
    factors = (base, pow(base, -1, 2**64))
    return tuple(np.cumprod(np.full(count, factor, np.uint64)) for factor in factors)
