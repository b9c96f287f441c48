"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

A document is a bag of word shingles, each weighted by its frequency times its inverse document
frequency, which downweights boilerplate. Improved consistent weighted sampling (Ioffe,
2010) gives two documents the same sample with probability equal to their weighted Jaccard
similarity. LSH banding finds candidates, which are verified by exact similarity. Pages from one
template often share a band by chance; sketches prune them before their shingles are compared.

Exact duplicates are merged first and count once in the document frequencies, which cover all
distinct texts. A text with too much weight in shingles unique to it cannot reach
the threshold with any other text, and is not sampled.

Near duplicates raise the document frequencies of their shared shingles, but not of their edits. So
the larger their group, the lower their TF-IDF similarity. Texts in such a group are therefore also
sampled and compared under *flat* weights, which do not decrease as the group grows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.errors import InputError
from mailsift.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    flatten_list_column,
    build_list_column,
    mix64,
    sizes_to_run_ids,
    concat_ranges,
    find_run_offsets,
    run_sums,
    text_chunk_slices,
    whole,
)
from mailsift.llm.components import connected_components
from mailsift.llm.linking import CELL_BYTES, bucket_keys, similarity_classes
from mailsift.llm.sketches import (
    WEIGHT_STEP,
    Sketches,
    Tolerance,
    to_bit_planes,
    weight_bins,
)
from mailsift.llm.tally import BLOCK_BYTES, TextBlocks, KeyCounts, GlobalCounts
from mailsift.llm.texts import WordBatch, document_id, document_text, text_digest
from mailsift.operators.lookup import Lookup
from mailsift.sources.scratch import Workspace, stage

# Fixed-point scale: weights are integers, so sums do not depend on summation order.
IDF_UNITS = 1 << 12

_LEAST_GROUP = 3
_BOILERPLATE_SHARE = 1 / 4
_SPARE_HASH_BITS = 16
_BYTES_PER_SHINGLE = 6
_PORTION_BYTES = 1 << 19
_TABLE_BITS = 12
_SHINGLES_AT_ONCE = 1024
_MEMBERS = (
    "member bigint, buckets array<bigint>, home bigint, crowd bigint, bytes bigint, "
    "shingles array<bigint>, weights array<bigint>, sketch array<bigint>"
)


@dataclass(frozen=True)
class NearDuplicates:
    """A near-duplicate detector with its similarity and partitioning settings.

    Words are lowercased and stripped of punctuation; in a script without spaces, each
    character is a word. Shingles are n-grams of ``shingle_words`` words, and a shorter
    text is one shingle. With ``n`` distinct texts of which ``df`` contain a shingle, its
    inverse document frequency is ``1 + ln((1 + n) / (1 + df))``. The default bands miss a pair
    at the threshold with probability 1 in 14,000, and a more similar pair far more rarely.

    Two texts in duplicate groups also match if they reach the threshold with flat weights
    in place of the inverse document frequencies: 1 for *boilerplate*, the shingles found in over a
    quarter of all texts, and 2 for the rest. A text is in a group if most of its shingles occur
    in three texts or more, unless it is templated: its boilerplate fraction is above one half but
    below the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_size: int = 5
    seed: int = 0
    block_bytes: int = BLOCK_BYTES
    cell_bytes: int = CELL_BYTES

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.threshold <= 1
        ):
            raise InputError(
                "shingles and bands must not be empty, nor the threshold outside 0-1"
            )

    @property
    def samples(self) -> int:
        """The number of samples in each text's MinHash signature."""
        return self.bands * self.band_size

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for every row.

        A class is a cluster of rows transitively connected by similar pairs, and its id is its
        smallest ``doc_id``. All but that document are duplicates. Null text is treated as empty, and a
        text without words matches only its exact duplicates. A null ``doc_id`` ranks last, ties between
        equal ids are broken by text digest, and identical rows get the same result. Other columns
        are ignored, and empty input gives empty output.
        """
        rows = self._copies(docs).attach(docs.select(document_id(), text_digest()))
        return rows.select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
            (F.col("class_size").isNotNull() & ~_is_cluster_representative()).alias(
                "is_duplicate"
            ),
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per cluster, even if rows repeat, with all its columns unchanged."""
        rows = docs.select(F.struct("*").alias("row"), document_id(), text_digest())
        rows = self._copies(docs).attach(rows)
        representatives = rows.filter(_is_cluster_representative()).dropDuplicates(
            ["digest"]
        )
        return (
            rows.filter("class_size IS NULL")
            .unionByName(representatives)
            .select("row.*")
        )

    def _copies(self, docs: DataFrame) -> Lookup:
        """Build a lookup from text digest to cluster, for clusters with more than one row."""
        with Workspace(docs.sparkSession) as workspace:
            texts = (
                docs.select(document_id(), document_text())
                .groupBy("text")
                .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
                .select(
                    "*", text_digest(), F.monotonically_increasing_id().alias("member")
                )
            )
            texts = workspace.stage(texts, "distinct-texts")
            tolerance = Tolerance(self.samples, self.threshold)
            components = similarity_classes(
                self._sampled(texts.select("member", "text")),
                lambda members: _WeightedJaccard(members, tolerance),
                workspace,
                self.cell_bytes,
                tolerance,
            )
            # Merge the components of a text's TF-IDF member (``id``) and flat-weight member (``~id``).
            links = components.selectExpr(
                *(f"greatest({column}, ~{column})" for column in components.columns)
            )
            components = connected_components(links, workspace)
            clustered_texts = (
                Lookup.measured(components, "member")
                .attach(texts.drop("text"))
                .filter("component IS NOT NULL OR copies > 1")
                .withColumn("component", F.coalesce("component", "member"))
            )
            representative = F.min(
                F.struct(F.isnull("first_id"), "first_id", "digest", "member")
            )
            clusters = clustered_texts.groupBy("component").agg(
                representative.first_id.alias("class_id"),
                representative.member.alias("head"),
                F.sum("copies").alias("class_size"),
            )
            clusters = Lookup.measured(
                workspace.stage(clusters, "classes"), "component"
            )
            assignments = clusters.attach(clustered_texts).selectExpr(
                "digest", "class_id", "class_size", "member = head AS leading_text"
            )
            return Lookup.measured(stage(assignments, "near-duplicates"), "digest")

    def _sampled(self, texts: DataFrame) -> DataFrame:
        """Compute the LSH band keys and shared shingles of each text that could have a match."""
        blocks = TextBlocks.of(texts, self.block_bytes)
        text_count = blocks.row_count
        # Scale the hash width with the corpus to keep the collision probability constant.
        hash_bits = min(max(blocks.text_bytes.bit_length(), 24) + _SPARE_HASH_BITS, 63)

        def count_doc_freqs(block: pa.Table) -> KeyCounts:
            bags = _ShingleCounts.of(block["text"], self.shingle_words, hash_bits)
            return KeyCounts(bags.vocabulary, np.bincount(bags.slots))

        def sample_block(block: pa.Table, doc_freqs: GlobalCounts) -> pa.Table:
            bags = _ShingleCounts.of(block["text"], self.shingle_words, hash_bits)
            return self._members(block["member"], bags, doc_freqs.counts, text_count)

        expected_shingles = blocks.text_bytes / _BYTES_PER_SHINGLE
        return blocks.apply(
            sample_block,
            blocks.tally(count_doc_freqs, 1 << hash_bits, expected_shingles),
            _MEMBERS,
        )

    def _members(
        self,
        ids: pa.ChunkedArray,
        bags: _ShingleCounts,
        vocab_doc_freqs: np.ndarray,
        text_count: int,
    ) -> pa.Table:
        doc_freqs = vocab_doc_freqs[bags.slots]
        idf = 1 + np.log((1 + text_count) / (1 + doc_freqs))
        idf_weights = np.rint(IDF_UNITS * idf).astype(np.int64)
        is_boilerplate = doc_freqs > _BOILERPLATE_SHARE * text_count
        flat_weights = IDF_UNITS * np.where(is_boilerplate, 1, 2)
        boilerplate_fraction = bags.share_of(is_boilerplate)
        is_templated = (boilerplate_fraction > 1 / 2) & (
            boilerplate_fraction < self.threshold
        )
        in_group = (bags.share_of(doc_freqs >= _LEAST_GROUP) > 1 / 2) & ~is_templated
        idf_members = self._weighed(ids.to_numpy(), bags, doc_freqs, idf_weights)
        flat_members = self._weighed(
            ~ids.to_numpy(), bags, doc_freqs, flat_weights, in_group
        )
        return pa.concat_tables([idf_members, flat_members])

    def _weighed(
        self,
        ids: np.ndarray,
        bags: _ShingleCounts,
        doc_freqs: np.ndarray,
        unit_weights: np.ndarray,
        text_mask: np.ndarray | bool = True,
    ) -> pa.Table:
        """Build members for the texts in ``text_mask``, with ``unit_weights`` per shingle occurrence."""
        weights = bags.counts * unit_weights
        totals = run_sums(weights, bags.bounds)
        is_shared = doc_freqs > 1
        shared_weight = run_sums(weights * is_shared, bags.bounds)
        is_candidate = text_mask & (
            shared_weight / np.maximum(totals, 1) >= self.threshold
        )
        shingles = bags.vocabulary[bags.slots]

        candidates = np.flatnonzero(is_candidate)
        signatures = np.empty((len(candidates), self.samples), np.uint64)
        locality_indices = np.empty(len(candidates), np.int64)
        for row, text_index in enumerate(candidates):
            span = slice(*bags.bounds[text_index : text_index + 2])
            signatures[row] = weighted_samples(
                shingles[span], weights[span], self.samples, self.seed
            )
            # Shingles are sorted by hash, so this is a MinHash of the text's more frequent half.
            locality_indices[row] = span.start + np.argmax(
                doc_freqs[span] >= np.median(doc_freqs[span])
            )

        shingle_mask = is_shared & np.repeat(is_candidate, np.diff(bags.bounds))
        sizes = run_sums(shingle_mask, bags.bounds)[candidates]
        # Members with different weighting schemes must not share a bucket.
        is_flat_weighted = np.repeat(ids[candidates] < 0, self.bands)
        buckets = signatures.reshape(-1, self.band_size).sum(axis=1) + is_flat_weighted
        bins = weight_bins(
            shingles[shingle_mask],
            bags.counts[shingle_mask] * (unit_weights[shingle_mask] // WEIGHT_STEP),
            sizes,
        )
        sketches = Sketches(
            to_bit_planes(signatures),
            bins,
            totals[candidates],
            shared_weight[candidates],
        )
        row_offsets = np.arange(len(candidates) + 1)
        return pa.table(
            {
                "member": ids[candidates],
                "buckets": build_list_column(
                    bucket_keys(buckets), self.bands * row_offsets
                ),
                "home": shingles[locality_indices].view(np.int64),
                "crowd": doc_freqs[locality_indices],
                "bytes": 16 * sizes,
                "shingles": build_list_column(
                    shingles[shingle_mask].view(np.int64), sizes_to_offsets(sizes)
                ),
                "weights": build_list_column(
                    weights[shingle_mask], sizes_to_offsets(sizes)
                ),
                "sketch": sketches.column(),
            }
        )


def weighted_samples(
    keys: np.ndarray, weights: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Return hashes of ``count`` consistent weighted samples of a non-empty weighted set.

    For each sample, a key draws ``r`` and ``c`` from Gamma(2, 1) and ``b`` from Uniform(0, 1). Its
    weight is quantized to a level ``t = floor(ln(weight) / r + b)``, and the key that
    minimizes ``ln(c) - r * (t - b + 1)`` is the sample, together with its level.
    """
    rates, log_costs, offsets = _random_tables(count, seed)
    columns = np.arange(count)
    min_cost = np.full(count, np.inf, np.float32)
    samples = np.zeros(count, np.uint64)
    for start in range(0, len(keys), _SHINGLES_AT_ONCE):
        chunk = slice(start, start + _SHINGLES_AT_ONCE)
        key_hashes = mix64(keys[chunk])
        rows = [
            (key_hashes >> _TABLE_BITS * n).astype(np.intp) % len(rates)
            for n in range(3)
        ]
        rate = rates.take(rows[0], axis=0)
        offset = offsets.take(rows[1], axis=0)
        level = np.floor(
            np.log(weights[chunk]).astype(np.float32)[:, None] / rate + offset
        )
        cost = log_costs.take(rows[2], axis=0) - rate * (level - offset + 1)
        best = cost.argmin(axis=0)
        best_level = level[best, columns].astype(np.int64)
        chunk_samples = mix64(key_hashes[best] + mix64(best_level * count + columns))
        samples = np.where(cost[best, columns] < min_cost, chunk_samples, samples)
        min_cost = np.minimum(cost[best, columns], min_cost)
    return samples


@lru_cache(maxsize=1)
def _random_tables(count: int, seed: int) -> list[np.ndarray]:
    """Precompute tables of random draws, each indexed by separate bits of a key's hash."""
    rng = np.random.default_rng(seed)
    shape = (1 << _TABLE_BITS, count)
    tables = (
        rng.gamma(2, size=shape),
        np.log(rng.gamma(2, size=shape)),
        rng.random(shape),
    )
    return [table.astype(np.float32) for table in tables]


@dataclass(frozen=True)
class _ShingleCounts:
    """Each text's distinct shingles, as ascending indices into a sorted vocabulary, with counts."""

    vocabulary: np.ndarray
    slots: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, size: int, hash_bits: int) -> _ShingleCounts:
        texts = whole(texts)
        chunks = (texts[rows] for rows in text_chunk_slices(texts, _PORTION_BYTES))
        hashes, lengths = map(
            np.concatenate,
            zip(*(_hash_shingles(chunk, size, hash_bits) for chunk in chunks)),
        )
        vocabulary, vocab_indices = np.unique(hashes, return_inverse=True)
        entries, counts = np.unique(
            sizes_to_run_ids(lengths) << 32 | vocab_indices, return_counts=True
        )
        offsets = np.searchsorted(entries, np.arange(len(texts) + 1) << 32)
        return cls(vocabulary, entries & 0xFFFFFFFF, counts, offsets)

    def share_of(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's shingles, repeats included, selected by ``mask``."""
        lengths = run_sums(self.counts, self.bounds)
        return run_sums(self.counts * mask, self.bounds) / np.maximum(lengths, 1)


def _hash_shingles(
    texts: pa.Array, size: int, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the number of shingles in each text."""
    words = WordBatch.folded(texts)
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    sizes = np.repeat(np.minimum(words.counts, size), counts)
    hashes = RollingHash(words.hashes()).of(
        concat_ranges(words.bounds[:-1], counts), sizes
    )
    return hashes >> (64 - hash_bits), counts


class _WeightedJaccard:
    """A threshold test on weighted Jaccard similarity: sum of minimum over sum of maximum weights."""

    def __init__(self, members: pa.Table, tolerance: Tolerance):
        self._tolerance = tolerance
        self._sketches = Sketches.read(members["sketch"])
        self._weights, self._bounds = flatten_list_column(members["weights"])
        shingles = whole(members["shingles"]).flatten().dictionary_encode()
        self._slots = shingles.indices.to_numpy().astype(np.intp)
        self._laid_out = np.zeros(len(shingles.dictionary), np.int64)

    def slack(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._tolerance.slack(self._sketches, left, right)

    def similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersections = np.zeros(len(left), np.int64)
        sizes = self._bounds[right + 1] - self._bounds[right]
        for start, stop in pairwise(find_run_offsets(left)):
            left_span = slice(*self._bounds[left[start] : left[start] + 2])
            right_indices = concat_ranges(
                self._bounds[right[start:stop]], sizes[start:stop]
            )
            self._laid_out[self._slots[left_span]] = self._weights[left_span]
            min_weights = np.minimum(
                self._laid_out[self._slots[right_indices]], self._weights[right_indices]
            )
            self._laid_out[self._slots[left_span]] = 0
            intersections[start:stop] = np.add.reduceat(
                min_weights, sizes_to_offsets(sizes[start:stop])[:-1]
            )
        unions = (
            self._sketches.totals[left] + self._sketches.totals[right] - intersections
        )
        return intersections / unions >= self._tolerance.threshold


def _is_cluster_representative() -> Column:
    return F.col("leading_text") & F.col("doc_id").eqNullSafe(F.col("class_id"))
