"""Sketch-based pruning of the cells that a member has to probe for near duplicates.

Pages built from the same template share buckets without being similar. Replicating each one to all
the cells of its buckets would shuffle the whole group once per cell. Instead, only sketches are
compared within each bucket, and a member is sent to the few cells they could not rule out.

Only members outside a bucket's largest component (flagged ``stray``) probe other cells. In a large
cluster of near duplicates, such a member may have matches in most cells but needs only one. It
therefore probes the best candidates first, and only those left unmerged probe all their candidates.

A large bucket is split into *tiles*, each comparing a bounded number of probe-side members
(``asks``) with a similarly bounded number of build-side members (``hosts``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrays import find_run_offsets
from mailsift.llm.sketches import Sketches, Tolerance, count_differing_samples
from mailsift.operators.lookup import Lookup
from mailsift.session import parallelism
from mailsift.sources.scratch import Workspace

TILE_MEMBERS = 1 << 12

_ROWS_PER_TASK = 1 << 18
_PAIRS_AT_ONCE = 1 << 15


def likeliest_cells(
    entries: DataFrame, tolerance: Tolerance, workspace: Workspace
) -> DataFrame:
    """Return at most two candidate cells per probing member and tile, with their ``bucket``.

    Of the cells from ``find_candidate_cells``, these hold the member's likeliest match inside and
    outside the bucket's largest component. A bucket missing from the result has no candidate cells.
    """
    return _scan_buckets(entries, tolerance, workspace, only_likeliest=True)


def find_candidate_cells(
    entries: DataFrame, tolerance: Tolerance, workspace: Workspace
) -> DataFrame:
    """Return the (``member``, ``cell``) pairs to probe, possibly with duplicates.

    ``entries`` has ``bucket``, ``member``, ``cell``, ``component`` and ``sketch``. If two members
    share a bucket but neither cell nor component, and their sketches do not rule out a match, then
    one of them is paired with the other's cell.
    """
    return _scan_buckets(entries, tolerance, workspace, only_likeliest=False).drop(
        "bucket"
    )


def _scan_buckets(
    entries: DataFrame, tolerance: Tolerance, workspace: Workspace, only_likeliest: bool
) -> DataFrame:
    split_buckets = workspace.stage(_find_split_buckets(entries), "divided-buckets")
    num_rows = split_buckets.agg(
        F.expr("zeroifnull(sum(2 * members * stray_parts))")
    ).first()[0]
    num_partitions = max(num_rows // _ROWS_PER_TASK, parallelism(entries.sparkSession))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            yield _build_probes(tiles, tolerance, only_likeliest)

    return (
        _assign_tiles(Lookup.measured(split_buckets, "bucket").matching(entries))
        .repartition(num_partitions, "bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "cell")
        .mapInArrow(scan_partition, "bucket bigint, member bigint, cell bigint")
    )


def _find_split_buckets(entries: DataFrame) -> DataFrame:
    """Find buckets spanning multiple cells and components, with largest component and tile grid."""
    components = entries.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        F.min("cell").alias("low"),
        F.max("cell").alias("high"),
    )
    return (
        components.groupBy("bucket")
        .agg(
            F.expr("sum(size) AS members"),
            F.expr("max(struct(size, component)).component AS largest"),
            F.expr(f"ceil(sum(size) / {TILE_MEMBERS}) AS host_parts"),
            F.expr(f"ceil((sum(size) - max(size)) / {TILE_MEMBERS}) AS stray_parts"),
            F.expr("min(low) != max(high) AS spread"),
        )
        .filter("spread AND stray_parts > 0")
        .drop("spread")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to one column of its bucket's tile grid as the build side.

    Members outside the largest component are also replicated to one row as the probe side.
    """
    column_tiles = (
        "transform(sequence(0, stray_parts - 1), it -> it * host_parts + host_part)"
    )
    row_tiles = "sequence(stray_part * host_parts, (stray_part + 1) * host_parts - 1)"
    return (
        members.selectExpr(
            "*",
            "pmod(xxhash64(member), host_parts) AS host_part",
            "IF(component = largest, NULL, pmod(xxhash64(member), stray_parts)) AS stray_part",
        )
        .selectExpr(
            "*",
            f"explode(array_union({column_tiles}, ifnull({row_tiles}, array()))) AS tile",
        )
        .selectExpr(
            *("bucket", "tile", "cell", "member", "component", "sketch"),
            "stray_part IS NOT NULL AS stray",
            "tile % host_parts = host_part AS hosts",
            "tile DIV host_parts <=> stray_part AS asks",
        )
    )


def _tile_offsets(rows: pa.Table) -> np.ndarray:
    return find_run_offsets(rows["bucket"].to_numpy(), rows["tile"].to_numpy())


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch])
        last_tile_start = _tile_offsets(rows)[-2]
        pending = rows[last_tile_start:].to_batches()
        if last_tile_start:
            yield rows[:last_tile_start]
    if pending:
        yield pa.Table.from_batches(pending)


def _build_probes(
    tiles: pa.Table, tolerance: Tolerance, only_likeliest: bool
) -> pa.RecordBatch:
    columns = ("bucket", "member", "cell", "component", "stray", "hosts", "asks")
    bucket, member, cell, component, can_probe, is_probe, is_build = (
        tiles[c].to_numpy() for c in columns
    )
    sketches = Sketches.read(tiles["sketch"])
    max_diffs = tolerance.most_differences
    probes = [np.zeros((3, 0), np.int64)]
    for start, stop in pairwise(_tile_offsets(tiles)):
        probe_rows, build_rows = (
            start + np.flatnonzero(mask[start:stop]) for mask in (is_probe, is_build)
        )
        probe_bits, build_bits = (
            sketches.planes.take(rows, -1) for rows in (probe_rows, build_rows)
        )
        step = _PAIRS_AT_ONCE // (len(build_rows) + 1) + 1
        for offset in range(0, len(probe_rows), step):
            is_close = (
                count_differing_samples(
                    probe_bits[..., offset : offset + step, None],
                    build_bits[..., None, :],
                )
                <= max_diffs
            )
            left, right = np.divmod(np.flatnonzero(is_close), max(len(build_rows), 1))
            left = probe_rows[offset + left]
            right = build_rows[right]
            # If both members can probe, only the one with the higher cell id does.
            should_probe = np.where(
                can_probe[right], cell[left] > cell[right], cell[left] != cell[right]
            )
            pairs = np.flatnonzero(should_probe & (component[left] != component[right]))
            if not len(pairs):
                continue
            bounds = sketches.greatest_similarity(left[pairs], right[pairs])
            may_match = bounds >= tolerance.threshold
            left = left[pairs[may_match]]
            right = right[pairs[may_match]]
            bounds = bounds[may_match]
            if only_likeliest:
                order = np.lexsort((-bounds, can_probe[right], left))
                best = order[
                    find_run_offsets(left[order], can_probe[right[order]])[:-1]
                ]
                left, right = left[best], right[best]
            candidates = np.stack([bucket[left], member[left], cell[right]])
            probes.append(candidates[:, find_run_offsets(*candidates)[:-1]])
    return pa.record_batch(
        list(np.concatenate(probes, axis=1)), ["bucket", "member", "cell"]
    )
