"""Candidate generation for an edit-distance self-join of lines, using a segment index.

If a line is split into one more segment than the number of allowed edits, a similar line must
contain one of those segments unchanged, at nearly the same position. Each line is therefore indexed
by (length, segment number, segment text), and probes the index at its own and slightly shorter
lengths with the few substrings that could match (Li, Deng, Wang and Feng, "Pass-Join", 2011).

Lines generated from the same template create hot keys on their boilerplate. The pigeonhole argument
holds for any disjoint segments, so lines with a hot key are re-indexed: they are split at several
finer granularities and indexed by their rarest segments, which fall in the text that varies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrays import (
    RollingHash,
    build_list_column,
    mix64,
    sizes_to_run_ids,
    concat_ranges,
    find_run_offsets,
    run_sums,
    text_chunk_slices,
    whole,
)
from mailsift.llm.linking import bucket_keys
from mailsift.llm.tally import TextBlocks, KeyCounts, GlobalCounts
from mailsift.llm.texts import CodePointBatch
from mailsift.sources.scratch import Workspace

# A key's count packs two values: its number of probes, plus this amount per line indexed under it.
_INDEXED = 1 << 32
# Split factors for the fine pass, as multiples of the minimum number of segments.
_FINE_SPLITS = (1, 2, 4, 8, 16, 32)
_MIN_FINE_SEGMENT_LENGTH = 2
_FINE_KEYS_PER_BYTE = 6
_SPARE_HASH_BITS = 16
_MEMBERS_SCHEMA = (
    "member bigint, buckets array<bigint>, home bigint, crowd bigint, bytes bigint, text string, "
    "crowded boolean"
)


@dataclass(frozen=True)
class SegmentIndex:
    """Segment index for up to ``max_edits`` edits. Keys with over ``crowd_limit`` probes are hot."""

    max_edits: int
    min_segment: int
    crowd_limit: int
    block_bytes: int

    def allowed_edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance from a line of each length to any at least as long."""
        return np.clip(lengths // self.min_segment - 1, 0, self.max_edits)

    def candidates(self, lines: DataFrame, workspace: Workspace) -> DataFrame:
        """Return the lines (member, text) that share an index key, as members for linking."""
        coarse_df = workspace.stage(self._coarse(lines), "probed-lines")
        hot_lines_df = coarse_df.filter("crowded").select("member", "text")
        if hot_lines_df.isEmpty():
            return coarse_df.drop("crowded")
        return (
            coarse_df.union(self._fine(hot_lines_df))
            .filter("size(buckets) > 0")
            .groupBy("member", "bytes", "text")
            .agg(
                F.flatten(F.collect_list("buckets")).alias("buckets"),
                F.max_by("home", F.struct("crowd", "home")).alias("home"),
                F.max("crowd").alias("crowd"),
            )
        )

    def _coarse(self, lines: DataFrame) -> DataFrame:
        blocks = TextBlocks.of(lines, self.block_bytes)
        expected_keys = blocks.row_count * sum(
            len(probe[2]) for probe in _enumerate_probes(self.max_edits, 1)
        )
        bits = _hash_bits(expected_keys)

        def count_keys(rows: pa.Table) -> KeyCounts:
            probes = self._probes_of(rows["text"], [1], bits)
            return probes.counts(indexed=probes.own)

        def find_candidates(rows: pa.Table, totals: GlobalCounts) -> pa.Table:
            return self._probes_of(rows["text"], [1], bits).meetings(
                rows, totals, self.crowd_limit
            )

        return blocks.apply(
            find_candidates,
            blocks.tally(count_keys, 1 << bits, expected_keys),
            _MEMBERS_SCHEMA,
        )

    def _fine(self, lines: DataFrame) -> DataFrame:
        blocks = TextBlocks.of(lines, self.block_bytes // max(_FINE_SPLITS) + 1)
        expected_keys = blocks.text_bytes * _FINE_KEYS_PER_BYTE
        bits = _hash_bits(expected_keys)

        def count_segments(rows: pa.Table) -> KeyCounts:
            probes = self._probes_of(rows["text"], _FINE_SPLITS, bits)
            return KeyCounts(*np.unique(probes.key[probes.own], return_counts=True))

        def count_keys(rows: pa.Table, frequencies: GlobalCounts) -> KeyCounts:
            probes = self._probes_of(rows["text"], _FINE_SPLITS, bits)
            num_required = (
                self.allowed_edits(pc.utf8_length(rows["text"]).to_numpy()) + 1
            )
            return probes.counts(
                indexed=probes.rarest(frequencies.counts, num_required)
            )

        def find_candidates(rows: pa.Table, totals: GlobalCounts) -> pa.Table:
            return self._probes_of(rows["text"], _FINE_SPLITS, bits).meetings(
                rows, totals, _INDEXED
            )

        frequencies = blocks.tally(count_segments, 1 << bits, blocks.text_bytes)
        key_counts = blocks.tally(
            count_keys, 1 << bits, expected_keys, given=frequencies
        )
        return blocks.apply(find_candidates, key_counts, _MEMBERS_SCHEMA)

    def _probes_of(
        self, texts: pa.ChunkedArray, split_factors: Sequence[int], bits: int
    ) -> _Probes:
        texts = whole(texts)
        probe_chunks = [
            [np.zeros(0, dtype) for dtype in (np.int64, np.uint64, np.int8, bool)]
        ]
        for chunk in text_chunk_slices(texts, (1 << 19) - 1):
            characters = CodePointBatch.of(texts[chunk])
            hashes = RollingHash(characters.codes)
            lengths = np.diff(characters.bounds)
            for edits, split_factor in product(
                range(1, self.max_edits + 1), split_factors
            ):
                num_segments = (edits + 1) * split_factor
                for length_diff, shift, segments in _enumerate_probes(
                    edits, split_factor
                ):
                    can_split = (split_factor == 1) | (
                        lengths - length_diff >= num_segments * _MIN_FINE_SEGMENT_LENGTH
                    )
                    lines = np.flatnonzero(
                        can_split & (self.allowed_edits(lengths - length_diff) == edits)
                    )
                    line, segment = np.repeat(lines, len(segments)), np.tile(
                        segments, len(lines)
                    )
                    length = lengths[line] - length_diff
                    start, end = (
                        length * n // num_segments + shift
                        for n in (segment, segment + 1)
                    )
                    in_bounds = np.flatnonzero((start >= 0) & (end <= lengths[line]))
                    line = line[in_bounds]
                    segment_id = (length << 24 | num_segments << 12 | segment)[
                        in_bounds
                    ]
                    text_hash = hashes.of(
                        characters.bounds[line] + start[in_bounds],
                        (end - start)[in_bounds],
                    )
                    key = (text_hash + mix64(segment_id)) >> (64 - bits)
                    is_own_segment = length_diff == shift == 0
                    probe_chunks.append(
                        np.broadcast_arrays(
                            chunk.start + line,
                            key,
                            np.int8(split_factor),
                            is_own_segment,
                        )
                    )
        return _Probes(*map(np.concatenate, zip(*probe_chunks)))


@dataclass(frozen=True)
class _Probes:
    """A block's probes as parallel arrays of line, index key, split factor and own-segment flag."""

    line: np.ndarray
    key: np.ndarray
    cut: np.ndarray
    own: np.ndarray

    def counts(self, indexed: np.ndarray) -> KeyCounts:
        """Return this block's partial count per key. Odd slots flag the keys that it indexes."""
        keys, key_idx = np.unique(self.key, return_inverse=True)
        segment_counts = np.bincount(key_idx[indexed], minlength=len(keys))
        flagged_slots = 2 * np.arange(len(keys)) + (segment_counts > 0)
        return KeyCounts(
            keys, np.bincount(key_idx) + _INDEXED * segment_counts, slots=flagged_slots
        )

    def rarest(self, frequencies: np.ndarray, num_required: np.ndarray) -> np.ndarray:
        """Select each line's ``num_required`` rarest own segments.

        They all come from the one split factor that minimizes their total frequency.
        """
        own_idx = np.flatnonzero(self.own)
        frequency = frequencies[np.unique(self.key[own_idx], return_inverse=True)[1]]
        order = np.lexsort((frequency, self.cut[own_idx], self.line[own_idx]))
        own_idx = own_idx[order]
        frequency = frequency[order]
        run_starts = find_run_offsets(self.line[own_idx], self.cut[own_idx])[:-1]
        line = self.line[own_idx[run_starts]]
        costs = np.bincount(
            sizes_to_run_ids(num_required[line]),
            frequency[concat_ranges(run_starts, num_required[line])],
        )
        best = np.lexsort((costs, line))[find_run_offsets(line)[:-1]]
        return own_idx[concat_ranges(run_starts[best], num_required[line[best]])]

    def meetings(
        self, rows: pa.Table, totals: GlobalCounts, hot_key_threshold: int
    ) -> pa.Table:
        """Return the rows that share an index key, with a bucket for each such key unless hot."""
        _, key_idx = np.unique(self.key, return_inverse=True)
        segment_counts, probe_counts = np.divmod(totals.counts[key_idx], _INDEXED)
        bucket_sizes = np.where(probe_counts <= hot_key_threshold, probe_counts, 0)
        matched = np.flatnonzero((segment_counts > 0) & (probe_counts > 1))
        matched = matched[
            np.lexsort((self.key[matched], -bucket_sizes[matched], self.line[matched]))
        ]
        bounds = find_run_offsets(self.line[matched])
        largest_idx = matched[bounds[:-1]]
        non_hot_idx = np.flatnonzero(bucket_sizes[matched])
        indexed = self.own & (totals.slots[key_idx] % 2 == 1)
        buckets = bucket_keys(
            self.key[matched[non_hot_idx]], probing=~indexed[matched[non_hot_idx]]
        )
        candidates = rows.take(self.line[largest_idx])
        return pa.table(
            {
                "member": candidates["member"],
                "buckets": build_list_column(
                    buckets, np.searchsorted(non_hot_idx, bounds)
                ),
                "home": self.key[largest_idx].view(np.int64),
                "crowd": bucket_sizes[largest_idx],
                "bytes": pc.binary_length(candidates["text"]).cast(pa.int64()),
                "text": candidates["text"],
                "crowded": run_sums(bucket_sizes[matched] == 0, bounds) > 0,
            }
        )


def _enumerate_probes(
    edits: int, split_factor: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each (length difference, position shift, segment numbers) combination to probe.

    With the minimum number of segments, there is always an unedited segment preceded by no more
    edits than segments, and likewise followed. This bounds its shift from both ends.
    """
    segments = np.arange((edits + 1) * split_factor)
    for length_diff, shift in product(range(edits + 1), range(-edits, edits + 1)):
        edits_before = abs(shift)
        edits_after = abs(length_diff - shift)
        if edits_before + edits_after <= edits:
            yield length_diff, shift, (
                segments[edits_before : edits + 1 - edits_after]
                if split_factor == 1
                else segments
            )


def _hash_bits(num_keys: int) -> int:
    """Return a hash width that makes key collisions rare. A collision only adds candidates."""
    return min(max(num_keys.bit_length(), 16) + _SPARE_HASH_BITS, 63)
