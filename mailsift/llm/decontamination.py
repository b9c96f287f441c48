"""Benchmark decontamination: detect exact and fuzzy matches of benchmark items in documents.

Items are bucketed into size classes. Document windows of each size are embedded and hashed like
the items (see ``cgk``), with enough repetitions to reach the target recall. Every hash collision
is verified by the exact edit distance between the full item and the text around the window. A
prefilter skips only windows that cannot be near a match (see ``passages``), so it costs no recall.

The documents are scanned once and never shuffled. A large benchmark is indexed in partitions of
bounded size; the scan then stages the candidate documents, which are searched once per partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.llm.arrays import text_chunk_slices, whole
from mailsift.llm.cgk import EditHasher, calibrated_hasher, sampling_window_length
from mailsift.llm.leak_index import LeakIndex
from mailsift.llm.passages import Passages, NgramBloomFilter, SizeClass, HashedTexts
from mailsift.llm.texts import document_id, document_text, text_digest
from mailsift.operators.lookup import Lookup
from mailsift.shipping import ship_package
from mailsift.sources.scratch import Workspace, stage

_MATCHES_SCHEMA = "digest string, item_id bigint, partial boolean, edits bigint, start bigint, end bigint"
_BYTES_PER_ITEM = 128
_BYTES_PER_WORD = 6
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Decontamination:
    """Benchmark leak detector with configurable match thresholds and recall.

    Texts are tokenized into lowercase words without punctuation; in scripts without spaces, each
    character is a word. A document span leaks an item of ``n`` words if it is within
    ``edit_rate * n`` word edits of it. At least ``min_words`` words must be unchanged, so items of
    that length or shorter require an exact match. Even single-word items match, so exclude answers
    such as "yes" from the benchmark.

    Items longer than ``passage_words`` are matched on any of their overlapping passages and then
    verified in full. If only a passage is within the threshold, the leak is marked as partial.

    Exact copies are always found, and there are no false positives. A copy with the maximum allowed
    edits is found with probability at least ``recall``, regardless of the edit positions.
    """

    edit_rate: float = 0.2
    min_words: int = 8
    passage_words: int = 64
    recall: float = 0.95
    coordinates: int = 4
    seed: int = 0
    part_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate < 1 and 0 < self.recall < 1 and self.coordinates > 1
        ):
            raise InputError(
                "edit rate and recall must be below 1, and coordinates at least 2"
            )
        if not 0 < 2 * self.min_words <= self.passage_words:
            raise InputError(
                "a passage must have room for twice the least number of words"
            )

    def find_leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaks`` for each row, given a ``benchmark`` of item_id and text.

        ``leaks`` holds the best match found for each leaked item: ``item_id``, ``edits``, the
        ``start`` and exclusive ``end`` word offsets in the document, and a ``partial`` flag.
        Full matches take precedence over partial ones, and ties go to the earlier span. Null texts
        in either input are treated as empty and match nothing. IDs are passed through and may be
        null. Duplicate documents each get a result, while identical items are deduplicated. Other
        columns are ignored, and an empty benchmark produces no leaks.
        """
        joined_df = self._leaks(docs, benchmark).attach(
            docs.select(document_id(), text_digest())
        )
        return joined_df.select("doc_id", F.coalesce("leaks", F.array()).alias("leaks"))

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that have no leaks, with all columns unchanged."""
        keyed_df = docs.select(F.struct("*").alias("row"), text_digest())
        leak_lookup = self._leaks(docs, benchmark).select(F.lit(True).alias("leaking"))
        return leak_lookup.attach(keyed_df).filter("leaking IS NULL").select("row.*")

    def allowed_edits(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for passages with the given word counts."""
        edits_by_rate = (word_counts * self.edit_rate + 1e-9).astype(int)
        return np.minimum(edits_by_rate, np.maximum(word_counts - self.min_words, 0))

    def _leaks(self, docs: DataFrame, benchmark: DataFrame) -> Lookup:
        """Build a lookup of the leaks in each contaminated text, keyed by text digest."""
        spark = docs.sparkSession
        ship_package(spark)
        items_df = benchmark.select(F.col("item_id").cast("bigint"), document_text())
        total_bytes = items_df.agg(
            F.zeroifnull(F.sum(F.octet_length("text") + _BYTES_PER_ITEM))
        ).first()[0]
        num_partitions = max(math.ceil(total_bytes / self.part_bytes), 1)
        partitions = [
            items_df.filter(F.pmod(F.xxhash64("*"), F.lit(num_partitions)) == i)
            for i in range(num_partitions)
        ]
        texts_df = docs.select(text_digest(), document_text())
        with Workspace(spark) as workspace:
            if num_partitions > 1:
                bloom_filter = NgramBloomFilter.for_words(
                    total_bytes // _BYTES_PER_WORD
                )
                for partition_df in partitions:
                    bloom_filter.add(
                        self._passages(partition_df)[1], self._size_classes()
                    )
                broadcast = spark.sparkContext.broadcast(bloom_filter)
                texts_df = workspace.stage(
                    _filter_candidates(texts_df, broadcast), "suspects"
                )
                broadcast.destroy()
            match_dfs = []
            for partition_df in partitions:
                broadcast = spark.sparkContext.broadcast(self._index(partition_df))
                match_dfs.append(
                    workspace.stage(_find_matches(texts_df, broadcast), "matches")
                )
                broadcast.destroy()
            best_match = F.min(F.struct("partial", "edits", "start", "end"))
            leak_struct = F.expr(
                "struct(item_id, best.edits, best.start, best.end, best.partial)"
            )
            leaks_df = (
                reduce(DataFrame.union, match_dfs)
                .groupBy("digest", "item_id")
                .agg(best_match.alias("best"))
                .groupBy("digest")
                .agg(F.sort_array(F.collect_list(leak_struct)).alias("leaks"))
            )
            return Lookup.measured(stage(leaks_df, "leaks"), "digest")

    def _size_classes(self) -> list[SizeClass]:
        # The first hash key of an exact copy must not sample words past the end of the copy.
        max_exact_words = max(self.min_words, sampling_window_length(self.coordinates))
        return SizeClass.all(self.passage_words, max_exact_words, self.allowed_edits)

    def _passages(self, partition_df: DataFrame) -> tuple[pa.Array, Passages]:
        items = partition_df.distinct().toArrow()
        return whole(items["item_id"]), Passages.of(items["text"], self.passage_words)

    def _index(self, partition_df: DataFrame) -> tuple[pa.Array, LeakIndex]:
        def build_hasher(size_class: SizeClass) -> EditHasher:
            return calibrated_hasher(
                size_class.most,
                size_class.edits,
                self.coordinates,
                self.recall,
                self.seed,
            )

        item_ids, passages = self._passages(partition_df)
        index = LeakIndex.of(
            passages, self._size_classes(), self.allowed_edits, build_hasher
        )
        return item_ids, index


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, HashedTexts]]:
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], _CHUNK_BYTES):
            yield batch[chunk], HashedTexts.of(batch["text"][chunk])


def _filter_candidates(
    texts_df: DataFrame, bloom_filter: Broadcast[NgramBloomFilter]
) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashed_texts in _iter_chunks(batches):
            is_candidate = np.zeros(len(batch), bool)
            for _, text_idx, _ in bloom_filter.value.windows(hashed_texts):
                is_candidate[text_idx] = True
            yield batch.filter(is_candidate)

    return texts_df.mapInArrow(filter_batches, "digest string, text string")


def _find_matches(
    texts_df: DataFrame, broadcast_index: Broadcast[tuple[pa.Array, LeakIndex]]
) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, index = broadcast_index.value
        for batch, hashed_texts in _iter_chunks(batches):
            text_idx, item_idx, partial, *alignment = index.search(hashed_texts)
            columns = [
                batch["digest"].take(text_idx),
                item_ids.take(item_idx),
                partial > 0,
                *alignment,
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in _MATCHES_SCHEMA.split(",")]
            )

    return texts_df.mapInArrow(search_batches, _MATCHES_SCHEMA)
