"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.lookup import Lookup
from mailsift.shipping import ship_package
from mailsift.sources.scratch import Workspace

LINKS_SCHEMA = "member bigint, component bigint"
LINKS_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``member`` and ``component`` for each node in ``edges``, which has two id columns.

    A component's id is the id of one of its members. The graph is contracted by merging each node
    into its lowest-hash neighbour until at most ``edges_per_task`` edges remain for a single task.
    Each iteration removes a constant fraction of the nodes, even in path and star graphs
    (Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via local contractions").
    """
    ship_package(edges.sparkSession)
    edges = workspace.stage(edges.toDF("left", "right"), "links")
    merges: list[DataFrame] = []
    while edges.count() > edges_per_task:
        symmetric_edges = edges.union(edges.select("right", "left"))
        candidates = symmetric_edges.select(
            "left", F.explode(F.array("left", "right")).alias("right")
        )
        min_hash_node = F.min_by("right", F.xxhash64("right", F.lit(len(merges))))
        merge = (
            candidates.groupBy("left").agg(min_hash_node).toDF("member", "component")
        )
        merges.append(workspace.stage(merge, "merges"))
        contracted = _replace_with_component_ids(
            _replace_with_component_ids(edges, "left", merges[-1]), "right", merges[-1]
        )
        endpoints = F.least("left", "right").alias("left"), F.greatest(
            "left", "right"
        ).alias("right")
        edges = workspace.stage(
            contracted.filter("left != right").select(*endpoints).distinct(), "links"
        )
    components = workspace.stage(
        edges.coalesce(1).mapInArrow(_local_components, LINKS_SCHEMA), "components"
    )
    for merge in reversed(merges):
        components = workspace.stage(
            _replace_with_component_ids(merge, "component", components), "components"
        )
    return components


def united(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union-find roots after merging each pair. A set's root is its smallest node."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.stack([batch["left"], batch["right"]]) for batch in batches]
    if edges:
        members, endpoints = np.unique(
            np.concatenate(edges, axis=1), return_inverse=True
        )
        roots = united(np.arange(len(members)), *endpoints.reshape(2, -1))
        yield pa.record_batch({"member": members, "component": members[roots]})


def _replace_with_component_ids(
    df: DataFrame, column: str, mapping_df: DataFrame
) -> DataFrame:
    """Replace ids in ``column`` with their components in ``mapping_df``, keeping unmatched ids."""
    joined_df = Lookup.measured(mapping_df.toDF(column, "new_name"), column).attach(df)
    return joined_df.withColumn(column, F.coalesce("new_name", column)).select(
        *df.columns
    )
