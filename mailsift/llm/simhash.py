"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated first. Their bits are then split into more blocks than the Hamming
radius, so two matching fingerprints agree exactly on some blocks (Manku, Jain and Das Sarma, 2007).
Each combination of blocks partitions the fingerprints into *shards*, and a task builds one row of
BK-trees per shard. An oversized shard is split into parts of bounded size, and each part searches
its own trees and those of earlier parts. A search emits a spanning forest of its matches rather
than every matching pair.

The trees are joined to the queries with a broadcast join if their measured size allows it, and
with a shuffle join otherwise.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.functions.text import evaluate_once
from mailsift.llm.arrays import flatten_list_column, chunk_slices
from mailsift.llm.bk_trees import BITS, BKForest
from mailsift.llm.components import LINKS_SCHEMA, connected_components, united
from mailsift.llm.texts import WORD_PATTERN, document_id, document_text, text_digest
from mailsift.operators.lookup import Lookup
from mailsift.session import parallelism
from mailsift.shipping import ship_package
from mailsift.sources.scratch import Workspace, stage

# Require more matching blocks once the average tree would exceed 2**_TREE_BITS nodes.
_TREE_BITS = 8
_MAX_MATCHING_BLOCKS = 3
_PARTS_PER_TASK = 256
_HASHES_PER_BATCH = 1 << 15
_FORESTS_SCHEMA = (
    "shard bigint, part int, parts int, mask bigint, nodes binary, edges binary"
)


@dataclass(frozen=True)
class SimHash:
    """SimHash deduplication, with settings for shingling, matching and partitioning.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A shingle is
    ``shingle_words`` words joined by single spaces, and a shorter text forms one shingle. A
    fingerprint bit is set if it is set in over half of the shingles' XXH64 hashes, counting
    duplicates. Two fingerprints are linked if their Hamming distance is at most ``radius``.
    """

    shingle_words: int = 3
    radius: int = 3
    part_size: int = 1 << 14
    broadcast_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.part_size) < 1
            or not 0 <= self.radius < BITS // 2
        ):
            raise InputError(
                "shingles and parts must not be empty, nor the radius outside 0 to 31"
            )

    def fingerprints(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        """Return each row's ``doc_id``, ``extra_cols`` and ``fingerprint`` (a signed integer)."""
        ship_package(docs.sparkSession)
        lowercased = F.translate(
            document_text(), string.ascii_uppercase, string.ascii_lowercase
        )
        words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
        hashes = evaluate_once(words, self._hashes).alias("hashes")
        hashes_df = docs.select(document_id(), *extra_cols, hashes)
        schema = hashes_df.drop("hashes").schema.toNullable().add("fingerprint", "long")
        return hashes_df.mapInArrow(_majority_bits, schema)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per row.

        A component contains all transitively linked rows, and its id is its minimum ``doc_id``.
        Text that is null or has no words gets fingerprint 0, which is matched like any other. A
        bit set in exactly half of the hashes is 0, and texts are never truncated. A component's id
        is null only if all its ``doc_id`` values are, and duplicate rows each get an output row.
        Other columns are ignored, and empty input gives empty output.
        """
        fingerprints_df = stage(self.fingerprints(docs), "fingerprints")
        return (
            self._shared(fingerprints_df)
            .attach(fingerprints_df)
            .select(
                "doc_id",
                "fingerprint",
                F.coalesce("component_id", "doc_id").alias("component_id"),
                F.coalesce("component_size", F.lit(1)).alias("component_size"),
            )
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per component (see ``components``), with all columns unchanged.

        The row with the minimum ``doc_id`` is kept, and ties are broken arbitrarily.
        """
        fingerprints_df = stage(self.fingerprints(docs, text_digest()), "fingerprints")
        linked_df = (
            self._shared(fingerprints_df)
            .matching(fingerprints_df)
            .select("digest", "name", "component_id")
        )
        digest_lookup = Lookup.measured(
            stage(linked_df.distinct(), "linked-texts"), "digest"
        )
        labeled_df = digest_lookup.attach(
            docs.select(F.struct("*").alias("row"), document_id(), text_digest())
        )
        canonical_df = labeled_df.filter("name IS NOT NULL AND doc_id <=> component_id")
        deduped_df = labeled_df.filter("name IS NULL").unionByName(
            canonical_df.dropDuplicates(["name"])
        )
        return deduped_df.select("row.*")

    def masks(self, num_fingerprints: int) -> list[int]:
        """Return bit masks sized for ``num_fingerprints``. Linked pairs agree on at least one."""
        required_bits, matching_blocks = num_fingerprints.bit_length() - _TREE_BITS, 1
        while matching_blocks < _MAX_MATCHING_BLOCKS and required_bits > BITS / (
            1 + self.radius / matching_blocks
        ):
            matching_blocks += 1
        num_blocks = matching_blocks + self.radius
        bounds = [1 << BITS * block // num_blocks for block in range(num_blocks + 1)]
        block_masks = [high - low for low, high in pairwise(bounds)]
        return [
            sum(selected) for selected in combinations(block_masks, matching_blocks)
        ]

    def _shared(self, fingerprints_df: DataFrame) -> Lookup:
        """Map fingerprints in multi-row components to their component's unique ``name``, id and size."""
        with Workspace(fingerprints_df.sparkSession) as workspace:
            aggs = F.min("doc_id").alias("component_id"), F.count("*").alias(
                "component_size"
            )
            distinct_df = workspace.stage(
                fingerprints_df.groupBy("fingerprint").agg(*aggs), "distinct"
            )
            links_df = self._links(
                workspace.stage(self._forests(distinct_df, workspace), "forests")
            )
            labels_df = connected_components(links_df.distinct(), workspace).toDF(
                "fingerprint", "name"
            )
            members_df = (
                Lookup.measured(labels_df, "fingerprint")
                .attach(distinct_df)
                .filter("name IS NOT NULL OR component_size > 1")
                .withColumn("name", F.coalesce("name", "fingerprint"))
            )
            totals = members_df.groupBy("name").agg(
                F.min("component_id").alias("component_id"),
                F.sum("component_size").alias("component_size"),
            )
            totals = Lookup.measured(workspace.stage(totals, "components"), "name")
            linked_df = totals.attach(members_df.select("fingerprint", "name"))
            return Lookup.measured(
                stage(linked_df, "linked-fingerprints"), "fingerprint"
            )

    def _hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (
                F.get(words, start + offset) for offset in range(self.shingle_words)
            )
            return F.xxhash64(F.concat_ws(" ", *shingle))

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        )
        return F.when(F.size(words) > 0, F.transform(starts, hash_shingle)).otherwise(
            F.array(F.lit(0))
        )

    def _forests(self, distinct_df: DataFrame, workspace: Workspace) -> DataFrame:
        """Build one row of serialized BK-trees for each part of each shard."""
        count = distinct_df.count()
        cores = parallelism(distinct_df.sparkSession)
        masks = np.array(self.masks(count), np.uint64).view(np.int64).tolist()
        shards_per_mask = math.ceil(max(2 * count / self.part_size, cores / len(masks)))
        fingerprint = F.col("fingerprint")
        shard_key = F.xxhash64(fingerprint.bitwiseAND(F.col("mask")))
        entries_df = distinct_df.select(
            fingerprint,
            F.posexplode(F.lit(masks).cast("array<bigint>")).alias("number", "mask"),
        ).withColumn(
            "shard",
            F.col("number") + len(masks) * F.pmod(shard_key, F.lit(shards_per_mask)),
        )

        num_parts = F.ceil(F.count("*") / self.part_size).cast("int").alias("parts")
        oversized_df = workspace.stage(
            entries_df.groupBy("shard").agg(num_parts).filter("parts > 1"), "crowded"
        )
        return (
            Lookup.measured(oversized_df, "shard")
            .attach(entries_df.drop("number"))
            .fillna({"parts": 1})
            .withColumn("part", F.pmod(F.xxhash64(fingerprint), "parts").cast("int"))
            .repartition(
                max(shards_per_mask * len(masks) // _PARTS_PER_TASK, cores),
                "shard",
                "part",
            )
            .groupBy("shard", "part")
            .applyInArrow(_build_forest, _FORESTS_SCHEMA)
        )

    def _links(self, forests_df: DataFrame) -> DataFrame:
        total_bytes = F.zeroifnull(F.sum(F.length("nodes") + F.length("edges")))
        num_searches, total_bytes = forests_df.agg(
            F.zeroifnull(F.sum(F.col("part") + 1)), total_bytes
        ).first()
        num_partitions = max(
            num_searches // _PARTS_PER_TASK, parallelism(forests_df.sparkSession)
        )
        keys = ["shard", "part", "asker"]
        queries_df = forests_df.selectExpr(
            "shard",
            "part AS asker",
            "nodes AS queries",
            "explode(sequence(0, part)) AS part",
        ).repartition(num_partitions, *keys)
        if total_bytes <= self.broadcast_bytes:
            joined_df = queries_df.join(F.broadcast(forests_df), ["shard", "part"])
        else:
            replicated_df = forests_df.selectExpr(
                "*", "explode(sequence(part, parts - 1)) AS asker"
            )
            joined_df = queries_df.join(
                replicated_df.repartition(num_partitions, *keys).hint("merge"), keys
            )

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _spanning_links(row, self.radius) for row in batch.to_pylist()
                )

        return joined_df.select("mask", "nodes", "edges", "queries").mapInArrow(
            search, LINKS_SCHEMA
        )


def _majority_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each hash list to a fingerprint by bitwise majority vote. Lists must be non-empty."""
    for batch in batches:
        values, bounds = flatten_list_column(batch["hashes"])
        sizes = np.diff(bounds)
        fingerprints = np.zeros(len(batch), np.int64)
        for chunk in chunk_slices(sizes, _HASHES_PER_BATCH):
            hashes = values[bounds[chunk.start] : bounds[chunk.stop]]
            starts = bounds[chunk] - bounds[chunk.start]
            votes = np.array(
                [np.add.reduceat(hashes >> bit & 1, starts) for bit in range(BITS)]
            )
            fingerprints[chunk] = (1 << np.arange(BITS)) @ (2 * votes > sizes[chunk])
        yield batch.drop_columns("hashes").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _build_forest(entries: pa.Table) -> pa.Table:
    fingerprints, masks = (
        entries[n].to_numpy().view(np.uint64) for n in ("fingerprint", "mask")
    )
    forest = BKForest.of(fingerprints, masks[0])
    row = entries.select(["shard", "part", "parts", "mask"])[:1]
    row = row.append_column("nodes", [[forest.nodes.astype("<u8").tobytes()]])
    return row.append_column("edges", [[forest.edges.astype("<i8").tobytes()]])


def _spanning_links(row: dict, radius: int) -> pa.RecordBatch:
    """Search the row's BK-trees for its queries and return a spanning forest of the matches."""
    nodes, queries = (np.frombuffer(row[name], "<u8") for name in ("nodes", "queries"))
    mask = np.uint64(row["mask"] % 2**BITS)
    edges = np.frombuffer(row["edges"], "<i8")
    members, member_idx = np.unique(
        np.concatenate([nodes, queries]), return_inverse=True
    )
    roots = np.arange(len(members))
    for query, node, distance in BKForest(mask, nodes, edges).visits(queries, radius):
        is_match = distance <= radius
        roots = united(
            roots, member_idx[len(nodes) + query[is_match]], member_idx[node[is_match]]
        )
    members, non_roots = members.view(np.int64), np.flatnonzero(
        roots != np.arange(len(members))
    )
    return pa.record_batch(
        {"member": members[non_roots], "component": members[roots[non_roots]]}
    )
