"""Prevent reused Python workers from retaining memory allocated by earlier tasks."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Release unused memory to the operating system.

    Arrow and NumPy allocate from separate pools, and each pool stays at its peak size. So a
    worker that runs different operators in turn would otherwise grow to the sum of their peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
