"""Cluster similar members from candidate buckets without materializing all candidate pairs.

Members are partitioned into *cells* of bounded size, co-located with their likely matches; a large
cluster is salted across several cells. A task compares the rows within one cell, skips any pair
that it has already connected, and emits only a spanning forest. A cell's own members are its
*hosts*, and a *visit* replicates a member to another cell as a *guest*.

1. Each cell links its hosts to each other and to one leader of each of their buckets. That
   connects a cluster of true duplicates in linear time, however many cells it spans.
2. In a bucket that spans cells and still holds several components, every member outside the largest
   is replicated to all the bucket's cells. Any unconnected pair includes such a member, so
   the components are exactly those that verifying every pair of every bucket would give.

Replication fans out in two stages, to each *region* of cells and from there to the cells. So no row
lists all the cells of a cluster, and no task makes all the replicas of its leader. Only a large
bucket of *dissimilar* members costs quadratic time, spread over its cells. Members with sketches
spend that time on sketch comparisons only, and skip the cells that cannot match (see ``scouting``).
They also run step 2 twice: first against their likeliest matches, then against the remaining ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.arrays import (
    flatten_list_column,
    sizes_to_run_ids,
    chunk_slices,
    concat_ranges,
    find_run_offsets,
    run_sums,
)
from mailsift.llm.components import LINKS_SCHEMA, connected_components, united
from mailsift.llm.scouting import likeliest_cells, find_candidate_cells
from mailsift.llm.sketches import Tolerance
from mailsift.llm.worker_memory import release_memory
from mailsift.operators.lookup import Lookup, TableSize
from mailsift.session import parallelism
from mailsift.shipping import ship_package
from mailsift.sources.scratch import Workspace

CELL_BYTES = 8 << 20
REGION_CELLS = 2048

# Fixed overhead per member, which also bounds the number of pairs in a cell of tiny members.
_MEMBER_BYTES = 4096
_CELLS_PER_TASK = 8
# When cells are underfilled, split hot keys to the mean cell size, down to this fraction of a full cell.
_LEAST_FILLING = 1 / 16
_PAIRS_AT_ONCE = 1 << 20


class Comparison(Protocol):
    """A pairwise similarity test on one table of members, addressed by row index."""

    def slack(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a cheap bound: negative only if a pair cannot match, higher for likelier matches."""

    def similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Run the exact similarity test on pairs sorted by ascending ``left``."""


def bucket_keys(hashes: np.ndarray, probing: np.ndarray | bool = False) -> np.ndarray:
    """Encode keys for a member's ``buckets``. Two probe-only keys never form a candidate pair."""
    return (hashes << 1).view(np.int64) | probing


def similarity_classes(
    members: DataFrame,
    comparison_factory: Callable[[pa.Table], Comparison],
    workspace: Workspace,
    cell_bytes: int = CELL_BYTES,
    tolerance: Tolerance | None = None,
) -> DataFrame:
    """Return ``member`` and ``component`` for each member with a match in a shared bucket.

    ``members`` has a unique ``member`` id, its ``buckets`` (see ``bucket_keys``), the columns
    that the comparison reads and their size in ``bytes``. ``home`` is a locality key that a member
    probably shares with its matches, and ``crowd`` bounds the number of members with that key. A
    poor key affects only runtime, not results. With a ``tolerance``, members also need a ``sketch``.
    """
    spark = members.sparkSession
    ship_package(spark)
    members = members.withColumn("bytes", F.col("bytes") + _MEMBER_BYTES)
    members = workspace.stage(members, "members")
    total_bytes = members.agg(F.zeroifnull(F.sum("bytes"))).first()[0]
    num_cells = max(math.ceil(total_bytes / cell_bytes), parallelism(spark))
    tasks = max(num_cells // _CELLS_PER_TASK, parallelism(spark))
    split_bytes = max(total_bytes / num_cells, cell_bytes * _LEAST_FILLING)
    cells_per_key = F.greatest(F.col("crowd") * F.col("bytes") / split_bytes, F.lit(1))
    salt = F.pmod(
        F.xxhash64("member"), F.pow(2, F.ceil(F.log2(cells_per_key))).cast("bigint")
    )
    assigned = members.withColumn(
        "cell", F.pmod(F.xxhash64("home", salt), F.lit(num_cells))
    )
    assigned = assigned.drop("home", "crowd")

    def find_links(hosts: DataFrame, guests: DataFrame, among_hosts: bool) -> DataFrame:
        rows = hosts.withColumn("guest", F.lit(0)).unionByName(
            guests.withColumn("guest", F.lit(1))
        )
        rows = rows.repartition(tasks, "cell").sortWithinPartitions("cell", "guest")
        return rows.mapInArrow(
            lambda batches: _link_cells(batches, comparison_factory, among_hosts),
            LINKS_SCHEMA,
        )

    singletons = assigned.withColumn("component", F.col("member"))
    visits = workspace.stage(_leader_probes(assigned, tolerance), "visits")
    leaders = _travelling(singletons, visits, tasks)
    first_pass = connected_components(
        find_links(singletons, leaders, among_hosts=True), workspace
    )

    def attach_components(components: DataFrame) -> DataFrame:
        labeled = Lookup.measured(components, "member").attach(assigned)
        return labeled.withColumn("component", F.coalesce("component", "member"))

    def merge_components(
        components: DataFrame, labeled: DataFrame, visits: DataFrame
    ) -> DataFrame:
        visits = workspace.stage(visits, "visits")
        if visits.isEmpty():
            return components
        target_cells = visits.select(F.explode("cells").alias("cell")).distinct()
        hosts = Lookup(target_cells, ["cell"], TableSize(num_cells)).matching(labeled)
        new_links = find_links(
            hosts, _travelling(labeled, visits, tasks), among_hosts=False
        )
        return connected_components(components.union(new_links), workspace)

    labeled = attach_components(first_pass)
    if not tolerance:
        return merge_components(
            first_pass, labeled, _outlier_probes(labeled, workspace)
        )

    top_cells = likeliest_cells(
        _explode_buckets(labeled, "component", "sketch"), tolerance, workspace
    )
    top_cells = workspace.stage(top_cells, "likeliest-cells")
    if top_cells.isEmpty():
        return first_pass
    second_pass = merge_components(first_pass, labeled, _group_by_region(top_cells))

    labeled = attach_components(second_pass)
    unresolved_buckets = Lookup.measured(
        top_cells.select("bucket").distinct(), "bucket"
    )
    entries = unresolved_buckets.matching(
        _explode_buckets(labeled, "component", "sketch")
    )
    remaining_cells = find_candidate_cells(entries, tolerance, workspace).subtract(
        top_cells.drop("bucket")
    )
    return merge_components(second_pass, labeled, _group_by_region(remaining_cells))


def _explode_buckets(members: DataFrame, *columns: str) -> DataFrame:
    entries = members.select(
        F.explode("buckets").alias("key"), "cell", "member", *columns
    )
    return entries.selectExpr(
        "*", "shiftright(key, 1) AS bucket", "key & 1 = 0 AS indexed"
    )


def _region() -> Column:
    return F.expr(f"cell DIV {REGION_CELLS}")


def _group_by_region(visits: DataFrame) -> DataFrame:
    cells = F.collect_set("cell").alias("cells")
    return visits.groupBy("member", _region().alias("region")).agg(cells)


def _leader_probes(assigned: DataFrame, tolerance: Tolerance | None) -> DataFrame:
    """Return each bucket's leader (lowest indexed member id) with the bucket's other cells by region.

    Cells whose lowest member id fails the sketch prefilter are skipped; step 2 finds missed links.
    """
    sketch_prefix = F.lit(0)
    prefilter = F.lit(True)
    bucket_window = Window.partitionBy("bucket")
    if tolerance:
        sketch_prefix = F.get("sketch", 0)
        prefilter = tolerance.at_a_glance(F.col("glance"), F.col("leading"))
    leader_aggs = {"member": F.min("least"), "leading": F.min_by("glance", "least")}
    return _group_by_region(
        _explode_buckets(assigned.withColumn("glance", sketch_prefix), "glance")
        .groupBy("bucket", "cell")
        .agg(
            F.expr("min(member) FILTER (WHERE indexed) AS least"),
            F.expr("min_by(glance, member) AS glance"),
        )
        .withColumns(
            {name: agg.over(bucket_window) for name, agg in leader_aggs.items()}
        )
        .filter(F.expr("member IS DISTINCT FROM least") & prefilter)
    )


def _outlier_probes(labeled: DataFrame, workspace: Workspace) -> DataFrame:
    """Return members outside a bucket's largest component, with the other cells of their candidates."""
    entries = _explode_buckets(labeled, "component")
    split_buckets = (
        entries.groupBy("bucket", "cell", "component")
        .agg(F.expr("count(*) AS members"))
        .groupBy("bucket")
        .agg(
            F.collect_set(_region()).alias("regions"),
            F.expr("max(struct(members, component)).component AS largest"),
            F.expr(
                "min(component) != max(component) AND min(cell) != max(cell) AS divided"
            ),
        )
        .filter("divided")
    )
    candidates = Lookup.measured(
        workspace.stage(split_buckets, "divided-buckets"), "bucket"
    ).matching(entries)
    occupied_cells = candidates.groupBy("bucket", _region().alias("region")).agg(
        F.expr("collect_set(cell) AS cells"),
        F.expr("collect_set(cell) FILTER (WHERE indexed) AS indexed_cells"),
    )
    outliers = candidates.filter("component != largest").withColumn(
        "region", F.explode("regions")
    )
    other_cells = F.array_remove(
        F.array_distinct(F.flatten(F.collect_set("cells"))), F.col("cell")
    )
    return (
        Lookup.measured(
            workspace.stage(occupied_cells, "occupied-cells"), "bucket", "region"
        )
        .attach(outliers.drop("regions"))
        .withColumn("cells", F.expr("IF(indexed, cells, indexed_cells)"))
        .groupBy("member", "cell", "region")
        .agg(other_cells.alias("cells"))
        .filter("size(cells) > 0")
        .drop("cell")
    )


def _travelling(members: DataFrame, visits: DataFrame, tasks: int) -> DataFrame:
    """Replicate each member to every cell listed for it in ``visits``."""
    member_regions = visits.groupBy("member").agg(
        F.collect_list("region").alias("regions")
    )
    # A member has no more regions than cells, so the size of visits bounds that of member_regions.
    size_bound = Lookup.measured(visits, "member", "region").size
    return (
        Lookup(member_regions, ["member"], size_bound)
        .matching(members)
        .withColumn("region", F.explode("regions"))
        .drop("regions")
        .repartition(tasks, "member", "region")
        .join(visits, ["member", "region"])
        .withColumn("cell", F.explode("cells"))
        .drop("region", "cells")
    )


def _link_cells(
    batches: Iterator[pa.RecordBatch],
    comparison_factory: Callable[[pa.Table], Comparison],
    among_hosts: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield the component links found in each cell. A cell's hosts must precede its guests."""
    release_memory()
    for (_, is_guest), chunks in groupby(
        _split_by_cell_and_role(batches), key=lambda chunk: chunk[0]
    ):
        if not is_guest:
            hosts = pa.Table.from_batches([batch for _, batch in chunks])
            match_inputs = [(hosts, 0)] if among_hosts else []
        else:
            match_inputs = (
                (pa.concat_tables([hosts, pa.table(batch[row_slice])]), hosts.num_rows)
                for _, batch in chunks
                for row_slice in chunk_slices(batch["bytes"].to_numpy(), CELL_BYTES)
            )
        for members, query_start in match_inputs:
            before = members["component"].to_numpy()
            after = _match_members(
                members, hosts.num_rows, query_start, comparison_factory(members)
            )
            column_index = hosts.schema.get_field_index("component")
            hosts = hosts.set_column(
                column_index, hosts.field(column_index), [after[: hosts.num_rows]]
            )
            old_ids, new_ids = np.unique(
                np.stack([before, after])[:, before != after], axis=1
            )
            yield pa.record_batch({"member": old_ids, "component": new_ids})


def _split_by_cell_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        cell_ids = batch["cell"].to_numpy()
        is_guest = batch["guest"].to_numpy()
        for start, stop in pairwise(find_run_offsets(cell_ids, is_guest)):
            yield (cell_ids[start], is_guest[start]), batch[start:stop]


def _match_members(
    members: pa.Table, num_hosts: int, query_start: int, comparison: Comparison
) -> np.ndarray:
    """Match rows from ``query_start`` on against the first ``num_hosts``; return all component ids.

    Each query row tests its best candidate first. Once it is linked to a component, the other
    candidates in that component are skipped.
    """
    component_ids, nodes = np.unique(
        members["component"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(component_ids))
    for left, right in _candidate_pairs(members["buckets"], num_hosts, query_start):
        unconnected = roots[nodes[left]] != roots[nodes[right]]
        left = left[unconnected]
        right = right[unconnected]
        slack = comparison.slack(left, right)
        candidates = np.flatnonzero(slack >= 0)
        order = candidates[np.lexsort((-slack[candidates], left[candidates]))]
        left, right, top_k = left[order], right[order], 1
        while len(left):
            selected = concat_ranges(0, np.diff(find_run_offsets(left))) < top_k
            is_similar = comparison.similar(left[selected], right[selected])
            roots = united(
                roots,
                nodes[left[selected][is_similar]],
                nodes[right[selected][is_similar]],
            )
            pending = ~selected & (roots[nodes[left]] != roots[nodes[right]])
            left = left[pending]
            right = right[pending]
            top_k = 8 * top_k
    return component_ids[roots[nodes]]


def _candidate_pairs(
    buckets: pa.ChunkedArray, num_hosts: int, query_start: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches that pair each query row with every earlier host sharing a bucket with it."""
    keys, offsets = flatten_list_column(buckets)
    row_ids = sizes_to_run_ids(np.diff(offsets))
    host_order = np.argsort(keys[: offsets[num_hosts]])
    match_starts = np.searchsorted(keys[host_order], keys & ~1)
    match_counts = np.searchsorted(keys[host_order], keys ^ 1, "right") - match_starts
    query_costs = run_sums(match_counts, offsets[query_start:]) + num_hosts // 8
    for chunk in chunk_slices(query_costs, _PAIRS_AT_ONCE):
        start = query_start + chunk.start
        stop = query_start + chunk.stop
        key_slice = slice(offsets[start], offsets[stop])
        pair_mask = np.zeros((stop - start, num_hosts), bool)
        host_rows = row_ids[host_order][
            concat_ranges(match_starts[key_slice], match_counts[key_slice])
        ]
        pair_mask[
            np.repeat(row_ids[key_slice] - start, match_counts[key_slice]), host_rows
        ] = True
        left, right = np.nonzero(np.tril(pair_mask, start - 1))
        yield left + start, right
