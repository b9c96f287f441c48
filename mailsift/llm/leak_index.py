"""Index for matching texts against the items in one benchmark partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from mailsift.llm.arrays import mix64, chunk_slices, concat_ranges, find_run_offsets
from mailsift.llm.cgk import NO_KEY, EditHasher
from mailsift.llm.edit_distance import best_alignments
from mailsift.llm.passages import Passages, NgramBloomFilter, SizeClass, HashedTexts

_WALKS_PER_BATCH = 1 << 16
_COLLISIONS_PER_BATCH = 1 << 18
_ALIGNMENTS_PER_BATCH = 1 << 10


@dataclass(frozen=True)
class LeakIndex:
    """Benchmark items, their edit thresholds, and a table of passage hash keys per size class."""

    items: HashedTexts
    allowed: np.ndarray
    runs: NgramBloomFilter
    tables: dict[SizeClass, _KeyTable]

    @classmethod
    def of(
        cls,
        passages: Passages,
        size_classes: list[SizeClass],
        allowed_edits: Callable[[np.ndarray], np.ndarray],
        hasher_factory: Callable[[SizeClass], EditHasher],
    ) -> LeakIndex:
        """Build the index by embedding and hashing each passage in full."""
        bloom_filter = NgramBloomFilter.for_words(len(passages.items.hashes))
        bloom_filter.add(passages, size_classes)
        tables = {}
        for size_class in bloom_filter.classes:
            class_passages = passages.within(size_class)
            tables[size_class] = _KeyTable.of(
                class_passages,
                size_class,
                allowed_edits(class_passages.size),
                hasher_factory(size_class),
            )
        return cls(
            passages.items,
            allowed_edits(np.diff(passages.items.bounds)),
            bloom_filter,
            tables,
        )

    def search(self, texts: HashedTexts) -> np.ndarray:
        """Return the best match per text and item, as rows text, item, partial, edits, start, end."""
        results = [np.zeros((6, 0), np.int64)]
        for size_class, text_idx, starts in self.runs.windows(texts):
            for matches, anchors in self.tables[size_class].matches(
                texts, text_idx, starts
            ):
                is_partial = matches[2] > 0
                results += [
                    matches,
                    self._whole(texts, *matches[:2, is_partial], anchors[is_partial]),
                ]
        matches = np.concatenate(results, axis=1)
        matches = matches[:, np.lexsort(matches[::-1])]
        return np.ascontiguousarray(matches[:, find_run_offsets(*matches[:2])[:-1]])

    def _whole(
        self,
        texts: HashedTexts,
        text_idx: np.ndarray,
        item_idx: np.ndarray,
        anchor: np.ndarray,
    ) -> np.ndarray:
        """Verify long items in full, near the start offsets implied by their passage matches."""
        regions = anchor // np.diff(self.items.bounds)[item_idx]
        matches = []
        for (text_idx, item_idx, region), anchor in dict(
            zip(zip(text_idx, item_idx, regions), anchor)
        ).items():
            pattern = self.items[item_idx]
            max_edits = self.allowed[item_idx]
            context_start = max(region * len(pattern) - 2 * max_edits, 0)
            context = texts[text_idx][
                context_start : max((region + 2) * len(pattern) + 2 * max_edits, 0)
            ]
            if np.array_equal(
                texts[text_idx][max(anchor, 0) : anchor + len(pattern)], pattern
            ):
                matches.append(
                    (text_idx, item_idx, False, 0, anchor, anchor + len(pattern))
                )
            elif len(context) >= len(pattern) - max_edits:
                alignment = best_alignments(
                    pattern[None], np.array([len(pattern)]), context[None]
                )
                edits, start, end = np.ravel(alignment)
                if edits <= max_edits:
                    matches.append(
                        (
                            text_idx,
                            item_idx,
                            False,
                            edits,
                            context_start + start,
                            context_start + end,
                        )
                    )
        return np.array(matches, np.int64).reshape(-1, 6).T


@dataclass(frozen=True)
class _KeyTable:
    """The passages of one size class, stored as rows of word hashes, and their sorted hash keys."""

    passages: Passages
    own: SizeClass
    rows: np.ndarray
    allowed: np.ndarray
    hasher: EditHasher
    keys: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(
        cls,
        passages: Passages,
        size_class: SizeClass,
        max_edits: np.ndarray,
        hasher: EditHasher,
    ) -> _KeyTable:
        rows = passages.items.rows(passages.item, passages.start, size_class.most)
        rows *= np.arange(size_class.most) < passages.size[:, None]
        keys = hasher.keys(rows).ravel()
        order = np.argsort(keys)[np.count_nonzero(keys == NO_KEY) :]
        passage_idx = (order // hasher.repetitions).astype(np.int32)
        return cls(
            passages, size_class, rows, max_edits, hasher, keys[order], passage_idx
        )

    def matches(
        self, texts: HashedTexts, text_idx: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield verified matches near the given windows, with each full item's implied start."""
        window_size = self.own.most
        text_lengths = np.diff(texts.bounds)
        candidates = self._candidates(texts, text_idx, starts)
        for offset in range(0, candidates.shape[1], _ALIGNMENTS_PER_BATCH):
            text_idx, regions, passage_idx = candidates[
                :, offset : offset + _ALIGNMENTS_PER_BATCH
            ]
            # The context is wide enough to contain any match that overlaps a window in the region.
            context_starts = (regions - 1) * window_size - self.own.edits
            contexts = texts.rows(
                text_idx, context_starts, 4 * window_size + 2 * self.own.edits
            )
            edits, *span = best_alignments(
                self.rows[passage_idx], self.passages.size[passage_idx], contexts
            )
            starts, ends = (span + context_starts).clip(0, text_lengths[text_idx])
            item_idx = self.passages.item[passage_idx]
            is_partial = (
                self.passages.size[passage_idx]
                < np.diff(self.passages.items.bounds)[item_idx]
            )
            is_match = edits <= self.allowed[passage_idx]
            alignments = np.stack([text_idx, item_idx, is_partial, edits, starts, ends])
            yield alignments[:, is_match], (starts - self.passages.start[passage_idx])[
                is_match
            ]

    def _candidates(
        self, texts: HashedTexts, text_idx: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return (text, region, passage) for each key collision, bucketing window starts by region."""
        window_size = self.own.most
        candidates = [np.zeros((3, 0), np.int64)]
        batch_size = max(_WALKS_PER_BATCH // self.hasher.repetitions, 1)
        for batch in (
            slice(offset, offset + batch_size)
            for offset in range(0, len(text_idx), batch_size)
        ):
            windows = texts.rows(text_idx[batch], starts[batch], window_size)
            # The CGK walk must not terminate in the padding before the start of the text.
            positions = starts[batch, None] + np.arange(window_size)
            keys = self.hasher.keys(np.where(positions < 0, mix64(positions), windows))
            regions = np.stack([text_idx[batch], starts[batch] // window_size])
            region_offsets = find_run_offsets(*regions)
            first_window_idx = np.repeat(region_offsets[:-1], np.diff(region_offsets))
            for window_idx, passage_idx in self._collisions(keys):
                pairs = np.unique(
                    first_window_idx[window_idx] * len(self.rows) + passage_idx
                )
                window_idx, passage_idx = np.divmod(pairs, len(self.rows))
                candidates.append(np.vstack([regions[:, window_idx], passage_idx]))
        return np.concatenate(candidates, axis=1)

    def _collisions(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (window, passage) index pairs that share a hash key."""
        bucket_starts = np.searchsorted(self.keys, keys)
        window_idx, repetition_idx = np.nonzero(
            self.keys.take(bucket_starts, mode="clip") == keys
        )
        bucket_starts = bucket_starts[window_idx, repetition_idx]
        counts = (
            np.searchsorted(self.keys, keys[window_idx, repetition_idx], "right")
            - bucket_starts
        )
        for batch in chunk_slices(counts, _COLLISIONS_PER_BATCH):
            passage_idx = self.owners[
                concat_ranges(bucket_starts[batch], counts[batch])
            ]
            yield np.repeat(window_idx[batch], counts[batch]), passage_idx
