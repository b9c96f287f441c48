"""Split benchmark items into passages, group them by length, and find candidate match windows.

A copy with ``k`` edits loses at most ``q * k`` of a passage's n-grams of ``q`` words. So a window
of text that shares too few n-grams with a size class cannot contain any of its passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from mailsift.llm.arrays import sizes_to_run_ids, concat_ranges, salt_from_seed
from mailsift.llm.texts import WordBatch

_SIZE_CLASS_RATIO = 1.2
_MAX_NGRAM_SIZE = 3
# Long items are split into overlapping passages, with this many strides per passage length.
_OVERLAP = 4
_MAX_CELL_BITS = 23


@dataclass(frozen=True)
class SizeClass:
    """Passages of ``least`` to ``most`` words. A match shares ``needed`` n-grams of ``run`` words."""

    number: int
    least: int
    most: int
    edits: int
    run: int
    needed: int

    @classmethod
    def all(
        cls,
        max_words: int,
        max_exact_size: int,
        allowed_edits: Callable[[np.ndarray], np.ndarray],
    ) -> list[SizeClass]:
        """Build the classes up to ``max_words``. Each size up to ``max_exact_size`` gets its own."""
        classes, min_size = [], 1
        while min_size <= max_words:
            max_size = (
                min_size
                if min_size <= max_exact_size
                else min(int(min_size * _SIZE_CLASS_RATIO), max_words)
            )
            sizes = np.arange(min_size, max_size + 1)
            edits = allowed_edits(sizes)
            min_shared = {
                q: (sizes - q + 1 - q * edits).min()
                for q in range(1, _MAX_NGRAM_SIZE + 1)
            }
            ngram_size = max(q for q, count in min_shared.items() if count > 0)
            classes.append(
                cls(
                    len(classes),
                    min_size,
                    max_size,
                    int(edits.max()),
                    ngram_size,
                    int(min_shared[ngram_size]),
                )
            )
            min_size = max_size + 1
        return classes

    @property
    def bit(self) -> np.uint32:
        """The class's bitmask in an ``NgramBloomFilter``."""
        return np.uint32(1 << self.number % 32)

    def windows(
        self, hits: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate window's text index and relative start, given n-gram hit positions."""
        max_span = self.most + self.edits - self.run
        first_hits = hits[: max(len(hits) - self.needed + 1, 0)]
        last_hits = hits[self.needed - 1 :]
        text_ids = np.searchsorted(offsets, first_hits, "right") - 1
        is_dense = (last_hits - first_hits <= max_span) & (
            last_hits + self.run <= offsets[text_ids + 1]
        )
        text_ids = text_ids[is_dense]
        max_starts = first_hits[is_dense] + self.edits
        min_starts = last_hits[is_dense] - max_span - self.edits
        same_text_indices = np.flatnonzero(text_ids[1:] == text_ids[:-1]) + 1
        min_starts[same_text_indices] = np.maximum(
            min_starts[same_text_indices], max_starts[same_text_indices - 1] + 1
        )
        counts = max_starts - min_starts + 1
        return np.repeat(text_ids, counts), concat_ranges(
            min_starts - offsets[text_ids], counts
        )


@dataclass(frozen=True)
class HashedTexts:
    """A batch of texts as a flat array of normalized word hashes, with the offsets of each text."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedTexts:
        """Normalize and hash the words of a column without nulls."""
        words = WordBatch.folded(texts)
        return cls(words.hashes(), words.bounds)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]

    def rows(self, text: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
        """Return a row of ``size`` word hashes from each start, zero-padded outside its text."""
        positions = (self.bounds[text] + start)[:, None] + np.arange(size)
        in_bounds = (positions >= self.bounds[text, None]) & (
            positions < self.bounds[text + 1, None]
        )
        return self.hashes.take(positions, mode="clip") * in_bounds


@dataclass(frozen=True)
class Passages:
    """Benchmark passages, each given by its source ``item``, ``start`` offset and ``size``."""

    items: HashedTexts
    item: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_words: int) -> Passages:
        """Keep short items whole; split longer ones evenly, adding passages that overlap the splits.

        In a copy of the whole item, at least one even piece has no more than its share of the edits.
        """
        items = HashedTexts.of(texts)
        word_counts = np.diff(items.bounds)
        num_steps = _OVERLAP * -(-word_counts // max_words)
        counts = np.maximum(num_steps - _OVERLAP + 1, 0)
        item = sizes_to_run_ids(counts)
        step = concat_ranges(0, counts)
        start, end = (
            word_counts[item] * boundary // num_steps[item]
            for boundary in (step, step + _OVERLAP)
        )
        return cls(items, item, start, end - start)

    def within(self, size_class: SizeClass) -> Passages:
        """Return the passages that belong to ``size_class``."""
        mask = (size_class.least <= self.size) & (self.size <= size_class.most)
        return Passages(self.items, self.item[mask], self.start[mask], self.size[mask])


@dataclass
class NgramBloomFilter:
    """A Bloom filter of the passages' word n-grams, with a bit in each cell for each size class."""

    cells: np.ndarray
    classes: set[SizeClass] = field(default_factory=set)

    @classmethod
    def for_words(cls, num_words: int) -> NgramBloomFilter:
        """Create an empty filter sized for ``num_words`` words, capped at 32 MB."""
        return cls(
            np.zeros(1 << min(num_words.bit_length() + 4, _MAX_CELL_BITS), np.uint32)
        )

    def add(self, passages: Passages, classes: list[SizeClass]) -> None:
        """Insert the n-grams of ``passages`` into the filter."""
        ngram_sizes = {size_class.run for size_class in classes}
        cells = {n: self._cells_of(passages.items.hashes, n) for n in ngram_sizes}
        for size_class in classes:
            if len((subset := passages.within(size_class)).size):
                ngram_starts = concat_ranges(
                    subset.items.bounds[subset.item] + subset.start,
                    subset.size - size_class.run + 1,
                )
                self.cells[cells[size_class.run][ngram_starts]] |= size_class.bit
                self.classes.add(size_class)

    def windows(
        self, texts: HashedTexts
    ) -> Iterator[tuple[SizeClass, np.ndarray, np.ndarray]]:
        """Yield each size class with the ``SizeClass.windows`` that may contain its passages."""
        for ngram_size in {size_class.run for size_class in self.classes}:
            bits = self.cells.take(self._cells_of(texts.hashes, ngram_size))
            hits = np.flatnonzero(bits)
            for size_class in (
                size_class
                for size_class in self.classes
                if size_class.run == ngram_size
            ):
                yield size_class, *size_class.windows(
                    hits[bits[hits] & size_class.bit > 0], texts.bounds
                )

    def _cells_of(self, hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        ngram_hashes = hashes
        for offset in range(1, ngram_size):
            ngram_hashes = ngram_hashes[:-1] * salt_from_seed(0) + hashes[offset:]
        return (ngram_hashes >> (65 - len(self.cells).bit_length())).view(np.int64)
