"""Parallel file concatenation on a mounted file system, with one output stripe per task.

Stripe offsets are aligned to the stripe size, so no two machines write to the same page (a network
file system would not merge such writes). Tasks are idempotent: a retry writes the same bytes at
the same offset.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa

from mailsift.shipping import ship_package
from mailsift.sources.files import Location
from mailsift.sources.task_files import resolve_file_system

STRIPE_BYTES = 128 << 20

_BYTES_AT_ONCE = 4 << 20


def join_in_stripes(whole: Location, pieces: Sequence[Location]) -> None:
    """Concatenate ``pieces`` into the new file ``whole``, which is complete once this returns.

    The source files are not deleted.
    """
    ship_package(whole.spark)
    target, *sources = (resolve_file_system(file.path)[1] for file in (whole, *pieces))
    offsets = [0, *accumulate(part.size() for part in pieces)]
    stripe_size = STRIPE_BYTES

    def write_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                with open(target, "r+b") as file:
                    file.seek(start)
                    file.writelines(
                        _read_byte_range(sources, offsets, start, start + stripe_size)
                    )
                    file.flush()
                    os.fsync(file.fileno())
            yield batch

    whole.create("")
    stripes = whole.spark.range(
        0, offsets[-1], stripe_size, numPartitions=offsets[-1] // stripe_size + 1
    )
    stripes.mapInArrow(write_stripes, stripes.schema).write.save(
        format="noop", mode="append"
    )


def _read_byte_range(
    sources: list[str], offsets: list[int], pos: int, end: int
) -> Iterator[bytes]:
    """Yield bytes ``[pos, end)`` of the concatenated ``sources``, which start at ``offsets``."""
    while pos < min(end, offsets[-1]):
        index = bisect_right(offsets, pos) - 1
        with open(sources[index], "rb") as file:
            file.seek(pos - offsets[index])
            chunk = file.read(min(end, offsets[index + 1], pos + _BYTES_AT_ONCE) - pos)
        if not chunk:
            raise OSError(
                f"{sources[index]} has become shorter while it was being joined"
            )
        pos += len(chunk)
        yield chunk
