"""Remove exact and near-duplicate lines using a segment-partition similarity join.

Exact duplicates are collapsed first, so a line that appears in every document takes only one row.
Candidate pairs of distinct lines come from length-aware segment indexes (see ``segment_index``)
and are verified with banded bit-parallel edit distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.llm.edit_distance import MAX_BAND, BandedDistance
from mailsift.llm.linking import CELL_BYTES, similarity_classes
from mailsift.llm.segment_index import SegmentIndex
from mailsift.llm.tally import BLOCK_BYTES
from mailsift.llm.texts import WHITESPACE, CodePointBatch, document_id, document_text
from mailsift.operators.lookup import Lookup
from mailsift.sources.scratch import Workspace, stage


@dataclass(frozen=True)
class LineDedup:
    """Line-level deduplication with configurable similarity thresholds and partition sizes.

    Two lines are similar if they differ by at most ``max_edits`` code point insertions, deletions
    or substitutions. Any two very short lines are only a few edits apart, so the threshold is
    lowered to keep segments at least ``min_segment`` long: by default, no edits below 24
    characters and one below 36. Each pair uses the threshold of its shorter line.
    """

    max_edits: int = 2
    min_segment: int = 12
    crowd_limit: int = 2000
    block_bytes: int = BLOCK_BYTES
    cell_bytes: int = CELL_BYTES

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= MAX_BAND or self.min_segment < 1:
            raise InputError(
                f"allow 0 to {MAX_BAND} edits, and segments of a character or more"
            )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Keep the first line, by ``doc_id`` and position, per connected component of similar lines.

        Texts are split on line feeds, and blank lines are always kept. Returns one row per input
        row: ``doc_id``, ``n_lines`` (excluding blank lines), ``n_removed``, ``n_near`` (removed
        lines with no earlier exact duplicate), ``removed_lines`` (zero-based), ``text`` and
        ``near_copies``, which maps each near-duplicate ``line`` to the line kept in its place.

        Null texts are treated as empty. A null ``doc_id`` sorts last, and ties between equal IDs
        are broken by text hash. Identical rows count as one document, and each gets its result.
        Other columns are ignored, and empty input produces empty output.
        """
        keyed_df = docs.select(document_id(), document_text())
        keyed_df = keyed_df.withColumn("doc_hash", F.xxhash64("text"))
        originals_df = self._originals(keyed_df).withColumnsRenamed(
            {"doc_id": "id", "doc_hash": "hash"}
        )
        join_condition = keyed_df.doc_id.eqNullSafe(originals_df.id) & (
            keyed_df.doc_hash == originals_df.hash
        )

        non_blank_indices = F.transform(
            "lines", lambda line, i: F.when(~_is_blank(line), i)
        )
        all_indices = F.sequence(F.lit(0), F.size("lines") - 1)
        retained_indices = F.array_except(all_indices, "removed_lines")
        return (
            keyed_df.join(originals_df, join_condition, "left")
            .withColumn("lines", F.split("text", "\n"))
            .withColumn("filled", F.array_compact(non_blank_indices))
            .withColumn(
                "removed_lines", F.array_except("filled", F.coalesce("kept", F.array()))
            )
            .withColumn(
                "near_copies", F.sort_array(F.coalesce("near_copies", F.array()))
            )
            .select(
                "doc_id",
                F.size("filled").cast("bigint").alias("n_lines"),
                F.size("removed_lines").cast("bigint").alias("n_removed"),
                F.size("near_copies").cast("bigint").alias("n_near"),
                "removed_lines",
                F.array_join(
                    F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
                ).alias("text"),
                "near_copies",
            )
        )

    def _originals(self, keyed_df: DataFrame) -> DataFrame:
        """Return the retained line numbers and near-duplicate lines for each document."""
        first_occurrence = F.min(
            F.struct(F.isnull("doc_id").alias("last"), "doc_id", "doc_hash", "number")
        )
        exploded_lines = F.posexplode(F.split("text", "\n")).alias("number", "text")
        index = SegmentIndex(
            self.max_edits, self.min_segment, self.crowd_limit, self.block_bytes
        )
        with Workspace(keyed_df.sparkSession) as workspace:
            lines_df = (
                keyed_df.select("doc_id", "doc_hash", exploded_lines)
                .filter(~_is_blank(F.col("text")))
                .groupBy("text")
                .agg(first_occurrence.alias("first"))
                .withColumn("member", F.monotonically_increasing_id())
            )
            lines_df = workspace.stage(lines_df, "distinct-lines")
            components_df = similarity_classes(
                index.candidates(lines_df.select("member", "text"), workspace),
                lambda members: _EditDistance(members, index),
                workspace,
                self.cell_bytes,
            )
            labeled_df = Lookup.measured(components_df, "member").attach(
                lines_df.drop("text")
            )
            clustered_df = labeled_df.filter("component IS NOT NULL")
            canonical_lines = clustered_df.groupBy("component").agg(
                F.min("first").alias("head")
            )
            canonical_lines = Lookup.measured(
                workspace.stage(canonical_lines, "heads"), "component"
            )
            is_near_duplicate = F.coalesce(
                F.col("head") != F.col("first"), F.lit(False)
            )
            canonical_ref = F.expr(
                "struct(first.number line, head.doc_id kept_in, head.number kept_line)"
            )
            originals_df = (
                canonical_lines.attach(labeled_df)
                .groupBy("first.doc_id", "first.doc_hash")
                .agg(
                    F.collect_list(
                        F.when(~is_near_duplicate, F.col("first.number"))
                    ).alias("kept"),
                    F.collect_list(F.when(is_near_duplicate, canonical_ref)).alias(
                        "near_copies"
                    ),
                )
            )
            return stage(originals_df, "original-lines")


class _EditDistance:
    """Checks whether two lines are within the edit threshold of the shorter one."""

    def __init__(self, members: pa.Table, index: SegmentIndex):
        code_points = CodePointBatch.of(members["text"])
        self._lengths = np.diff(code_points.bounds)
        self._allowed = index.allowed_edits(self._lengths)
        self._distance = BandedDistance(
            code_points.codes, code_points.bounds, index.max_edits
        )
        one_hot = np.uint64(1) << (code_points.codes % 61).astype(np.uint8)
        self._parities = np.bitwise_xor.reduceat(one_hot, code_points.bounds[:-1])

    def slack(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # A substitution flips the parity of two character counts; an insertion or deletion flips one.
        length_diff = np.abs(self._lengths[left] - self._lengths[right])
        parity_flips = np.bitwise_count(self._parities[left] ^ self._parities[right])
        lower_bound = np.maximum(length_diff, (parity_flips + length_diff) / 2)
        return np.minimum(self._allowed[left], self._allowed[right]) - lower_bound

    def similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_edits = np.minimum(self._allowed[left], self._allowed[right])
        return self._distance.between(left, right) <= max_edits


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(WHITESPACE.decode())) == ""
