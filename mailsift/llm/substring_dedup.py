"""Exact substring deduplication across a corpus, with a count-min sketch as a prefilter.

1. Each block of documents builds a sketch of its word windows. The sketches are merged cell by
   cell, in shards, so the merged sketch scales with the corpus and is never held on one machine.
2. A window's estimated count is the minimum of its cells, and is never an underestimate. Only
   windows whose estimate reaches two are grouped, by a 128-bit fingerprint of their words.
3. Each block removes the words covered by windows confirmed as duplicates.

The texts are shuffled once for all three passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.llm.arrays import (
    RollingHash,
    build_list_column,
    sizes_to_run_ids,
    concat_ranges,
    find_run_offsets,
    run_sums,
)
from mailsift.llm.tally import BLOCK_BYTES, TextBlocks, KeyCounts, GlobalCounts
from mailsift.llm.texts import WordBatch, document_id, document_text
from mailsift.operators.lookup import Lookup
from mailsift.sources.scratch import stage

_REPEATED = 2
_BYTES_PER_WORD = 6
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, text string, "
    "removed array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    sketch_depth: int = 2,
    cells_per_word: float = 8.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared verbatim. All occurrences are removed, including
    repeats within a document, and duplicates are detected on the original input. The sketch's depth
    and width (in cells per word) affect how many windows are grouped, but never the result.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the
    remaining words joined by single spaces) and ``removed`` (zero-based, end-exclusive word ranges).

    Null text is treated as empty, and a text shorter than the window keeps all its words. Identical
    rows count as duplicates of each other. ``doc_id`` is passed through, so it may be null or
    non-unique. Other columns are ignored, and empty input gives empty output.
    """
    if min(window, sketch_depth, cells_per_word) <= 0:
        raise InputError("the window and the size of the sketch must be positive")
    blocks = TextBlocks.of(
        disambiguate_duplicate_ids(docs.select(document_id(), document_text())),
        block_bytes,
    )
    estimated_words = blocks.text_bytes / _BYTES_PER_WORD + 1
    sketch = CountMin(sketch_depth, math.ceil(estimated_words * cells_per_word))

    def build_block_sketch(rows: pa.Table) -> KeyCounts:
        return sketch.of(Windows.of(rows["text"], window))

    def find_candidates(rows: pa.Table, merged_sketch: GlobalCounts) -> KeyCounts:
        windows = Windows.of(rows["text"], window)
        slots = np.flatnonzero(
            sketch.estimates(windows, merged_sketch.counts) >= _REPEATED
        )
        return KeyCounts(
            windows.heads[slots], windows.counts[slots], windows.tails[slots], slots
        )

    def remove_duplicates(rows: pa.Table, exact_counts: GlobalCounts) -> pa.Table:
        windows = Windows.of(rows["text"], window)
        covered = windows.covered(exact_counts.slots[exact_counts.counts >= _REPEATED])
        return _remove_covered_words(windows.words, covered).add_column(
            0, "doc_id", rows["doc_id"]
        )

    merged_sketch = blocks.tally(
        build_block_sketch,
        sketch.cells,
        sketch.depth * estimated_words,
        ceiling=_REPEATED,
    )
    exact_counts = blocks.tally(
        find_candidates, 2**64, estimated_words, given=merged_sketch, ceiling=_REPEATED
    )
    return blocks.apply(remove_duplicates, exact_counts, _RESULT_SCHEMA)


def disambiguate_duplicate_ids(df: DataFrame) -> DataFrame:
    """Salt rows that have duplicate ids, so that identical rows are spread across blocks.

    The salt is materialized because every pass and every retry must partition the rows identically.
    """
    keyed_df = df.withColumn("number", F.xxhash64("doc_id"))
    duplicate_ids = (
        keyed_df.groupBy("number")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicate_ids = Lookup.measured(stage(duplicate_ids, "repeated-ids"), "number")
    if not duplicate_ids.size.rows:
        return df
    flagged_df = duplicate_ids.attach(keyed_df)
    salted_df = flagged_df.filter("copies > 1").withColumn(
        "number", F.monotonically_increasing_id()
    )
    return (
        flagged_df.filter("copies IS NULL")
        .union(stage(salted_df, "repeated-rows"))
        .drop("copies")
    )


@dataclass(frozen=True)
class Windows:
    """A block's distinct word windows, sorted by fingerprint and so independent of row order.

    ``heads`` and ``tails`` are the two halves of each fingerprint. The window starting at word
    ``starts[i]`` is an occurrence of the distinct window at index ``slots[i]``.
    """

    words: WordBatch
    size: int
    heads: np.ndarray
    tails: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, size: int) -> Windows:
        """Extract all sliding windows of ``size`` words that do not cross a text boundary."""
        words = WordBatch.verbatim(texts)
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - size + 1, 0)
        )
        heads, tails = (
            RollingHash(words.hashes(seed), seed).of(starts, size) for seed in (0, 1)
        )
        order = np.argsort(heads)
        runs = find_run_offsets(heads[order], tails[order])
        if len(find_run_offsets(heads[order[runs[:-1]]])) < len(runs):
            order = np.lexsort((tails, heads))
            runs = find_run_offsets(heads[order], tails[order])
        first_idx = order[runs[:-1]]
        counts = np.diff(runs)
        capped_counts = np.minimum(counts, _REPEATED).astype(np.uint8)
        slots = sizes_to_run_ids(counts).astype(np.int32)
        return cls(
            words,
            size,
            heads[first_idx],
            tails[first_idx],
            capped_counts,
            starts[order],
            slots,
        )

    def covered(self, slots: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any occurrence of the given distinct windows."""
        is_selected = np.zeros(len(self.heads), bool)
        is_selected[slots] = True
        starts = self.starts[is_selected[self.slots]]
        coverage_deltas = np.zeros(len(self.words.starts) + 1, np.int32)
        coverage_deltas[starts] = 1
        coverage_deltas[starts + self.size] -= 1
        return np.cumsum(coverage_deltas[:-1]) > 0


@dataclass(frozen=True)
class CountMin:
    """Dimensions of a count-min sketch that saturates at two. Only non-zero cells are shuffled."""

    depth: int
    width: int

    @property
    def cells(self) -> int:
        """The total number of cells across all rows."""
        return self.depth * self.width

    def of(self, windows: Windows) -> KeyCounts:
        """Build the sparse sketch for one block."""
        cells = [
            np.repeat(self._cells(windows, row), windows.counts)
            for row in range(self.depth)
        ]
        nonzero_cells, counts = np.unique(np.concatenate(cells), return_counts=True)
        return KeyCounts(nonzero_cells, np.minimum(counts, _REPEATED).astype(np.uint8))

    def estimates(self, windows: Windows, merged_counts: np.ndarray) -> np.ndarray:
        """Return each window's minimum counter, given merged counts of the block's non-zero cells."""
        min_counts = np.full(len(windows.heads), _REPEATED)
        for row in range(self.depth):
            nonzero_cells, cell_idx = np.unique(
                self._cells(windows, row), return_inverse=True
            )
            min_counts = np.minimum(min_counts, merged_counts[cell_idx])
            merged_counts = merged_counts[len(nonzero_cells) :]
        return min_counts

    def _cells(self, windows: Windows, row: int) -> np.ndarray:
        return (windows.heads + windows.tails * row) % self.width + row * self.width


def _remove_covered_words(words: WordBatch, covered: np.ndarray) -> pa.Table:
    text_ids = sizes_to_run_ids(words.counts)
    runs = find_run_offsets(covered, text_ids)
    removed_runs = np.flatnonzero(covered[runs[:-1]])
    starts = runs[removed_runs]
    ends = runs[removed_runs + 1]
    text_offsets = words.bounds[text_ids[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return pa.table(
        {
            "n_words": words.counts,
            "n_removed": run_sums(covered, words.bounds),
            "text": words.joined(~covered),
            "removed": build_list_column(spans, np.searchsorted(starts, words.bounds)),
        }
    )
